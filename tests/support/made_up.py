"""Builders for small synthetic test inputs."""

import json
import os
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkstream.formats import png
from inkstream.models import Classifier
from inkstream.sources.tables import SCHEMAS

START = datetime(2025, 3, 9, 1, 59, 48, tzinfo=UTC)


def timestamp_at(offset_seconds):
    return START + timedelta(seconds=offset_seconds)


def make_glyph(label, seed=0):
    """Generate a flattened, noisy 32x32 image with a bright bar whose position encodes the label (mod 8)."""
    pixels = np.random.default_rng([label, seed]).integers(0, 40, (32, 32))
    pixels[label % 8 * 4 : label % 8 * 4 + 4] += 200
    return pixels.ravel().tolist()


def make_glyph_png(label, seed=0):
    return png.encode(np.reshape(make_glyph(label, seed), (32, 32, 1)))


def fields(label, seed=0):
    return {
        f"feature{j}": pixel / 255 for j, pixel in enumerate(make_glyph(label, seed))
    } | {"label": label}


def make_message(message_id, offset_seconds, labels, feed_id=1):
    line = json.dumps(
        {
            str(pos): fields(label, 100 * message_id + pos)
            for pos, label in enumerate(labels)
        }
    )
    return {
        "message_id": message_id,
        "feed_id": feed_id,
        "split": "train",
        "received_at": timestamp_at(offset_seconds),
        "line": line,
    }


def samples(count):
    return [
        {
            "sample_id": 3 * i,
            "split": "train",
            "label": i % 4,
            "pixels": make_glyph(i % 4, i),
        }
        for i in range(count)
    ]


def make_file_change(change_id, name, offset_seconds, content):
    """Build a put event for a file in ``train/A``, or a delete event if ``content`` is ``None``."""
    row = {
        "change_id": change_id,
        "path": f"train/A/{name}",
        "changed_at": timestamp_at(offset_seconds),
        "content": content,
    }
    return row | {"kind": "delete" if content is None else "put"}


def classifier(model, seed=0):
    return Classifier(model, np.random.default_rng(seed).normal(0, 0.03, model.size))


def get_tensors(trained_classifier):
    return trained_classifier.model.unflatten(trained_classifier.weights)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_df(spark, name, rows):
    """Create a DataFrame with the named table's schema. Missing columns are filled with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows))


class LandingZone:
    """A streaming source directory where Parquet files are written in order and read one per trigger."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._folder = folder / "landing"
        self._name = name
        self._pieces = 0
        self._folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            self._pieces += 1
            path = self._folder / f"{self._pieces}.parquet"
            pq.write_table(make_arrow_table(self._name, rows), path)
            os.utime(path, (timestamp_at(self._pieces).timestamp(),) * 2)
        reader = self._spark.readStream.schema(SCHEMAS[self._name]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self._folder))

"""Ingest labelled images, publish them as messages, and train, evaluate and apply classifiers on Spark."""

from __future__ import annotations

import logging
import math
import signal
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from inkstream.glyphs import (
    BATCH_SIZE,
    CHECKPOINT_STEPS,
    SEND_INTERVAL_SECONDS,
    TEST_SAMPLES,
    TRAIN_SAMPLES,
    WINDOW_SECONDS,
)
from inkstream.jobs.fit import FitSettings, train_and_test
from inkstream.jobs.ingest import ingest_folder
from inkstream.jobs.predict import classify_directory
from inkstream.jobs.publish import publish_folder
from inkstream.models import BUILT_IN_MODELS, Classifier
from inkstream.operators.tasks import spread
from inkstream.operators.transforms import Normalize
from inkstream.session import create_session
from inkstream.sources.lines import (
    read_archive_stream,
    read_file_stream,
    read_socket_stream,
)
from inkstream.sources.tree import read_tree, read_tree_as_png
from inkstream.storage.folders import glob
from inkstream.streaming.base import Intake, MessageJob
from inkstream.streaming.evaluation import Evaluator
from inkstream.streaming.pictures import Galleries, Previews
from inkstream.streaming.training import Trainer
from inkstream.training.adam import Adam
from inkstream.training.checkpoints import (
    CheckpointStore,
    init_classifier,
    load_checkpoint,
)
from inkstream.training.run import FINAL_TAG, Schedule, epoch_length


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("inkstream").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.command(create_session(f"inkstream-{options.command.__name__}"), options)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load labelled images into a table of grey samples, setting bad files aside."""
    print(
        ingest_folder(
            _read_images(spark, options), options.output, strict=options.strict
        ).folder
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Write labelled images as JSON lines for the streaming commands."""
    layout = {
        "shuffle_seed": options.shuffle_seed,
        "lines_per_file": options.lines_per_file,
        "passes": options.passes,
    }
    files = _read_images(spark, options)
    print(
        publish_folder(
            files,
            options.output,
            options.batch_size,
            compression=options.compression,
            **layout,
        ).folder
    )


def fit(spark: SparkSession, options: Namespace) -> None:
    """Train a fresh model on the images of the root train, and report on those of the root test."""
    optimizer = Adam(options.learning_rate)
    settings = FitSettings(
        options.max_epochs,
        options.steps_per_epoch,
        optimizer=optimizer,
        seed=options.seed,
    )
    result = train_and_test(
        _read_images(spark, options),
        BUILT_IN_MODELS[options.model],
        options.output,
        settings,
    )
    print(result.report.read().first().text)


def classify(spark: SparkSession, options: Namespace) -> None:
    """Predict the class of every image with a saved model."""
    print(
        classify_directory(
            _read_images(spark, options),
            _load_classifier(spark, options),
            options.output,
        ).folder
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train on a stream of messages. A second run on the same output goes on where the first stopped."""
    start = init_classifier(spark, BUILT_IN_MODELS[options.model], options.seed)
    steps_per_epoch = epoch_length(options.num_samples, options.batch_size)
    schedule = Schedule(
        steps_per_epoch, options.checkpoint_epochs, options.checkpoint_steps
    )
    optimizer = Adam(options.learning_rate)
    wait = None if _is_live_source(options) else math.inf
    job = Trainer(
        spark,
        options.output,
        start,
        optimizer,
        schedule,
        _intake(options),
        wait,
        options.max_epochs,
    )
    previews = Previews(spark, options.output, job.intake) if options.previews else None
    _run_streaming_job(
        job.share_samples_with(previews) if previews else job, options, previews
    )


def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Evaluate a saved model on a stream of messages."""
    classifier = _load_classifier(spark, options)
    test_samples = options.num_samples or None
    galleries = (
        Galleries(spark, options.output, classifier) if options.galleries else None
    )
    job = Evaluator(
        spark,
        options.output,
        classifier,
        _intake(options),
        test_samples,
        options.batch_size,
        galleries,
    )
    _run_streaming_job(job, options, galleries)
    job.report.export(options.output)
    print(job.report.read().first().text)


def _read_images(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.images.endswith(".parquet"):
        return spread(spark.read.parquet(options.images), "path")
    return (read_tree_as_png if options.any_format else read_tree)(
        spark, options.images
    )


def _load_classifier(spark: SparkSession, options: Namespace) -> Classifier:
    path = options.checkpoints
    checkpoints = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else CheckpointStore(spark, path).read()
    )
    return load_checkpoint(checkpoints, BUILT_IN_MODELS[options.model], options.tag)


def _intake(options: Namespace) -> Intake:
    normalize = Normalize(options.mean, options.std, options.divisor)
    return Intake([normalize], window_seconds=options.interval, strict=options.strict)


def _is_live_source(options: Namespace) -> bool:
    return bool(options.socket or options.watch)


def _read_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    """Live lines are timed by the clock, and a finished archive by its batch numbers."""
    if options.socket:
        host, _, port = options.socket.rpartition(":")
        return read_socket_stream(spark, host, int(port), options.split)
    folder = f"{options.lines}/split={options.split}"
    if not options.watch and glob(spark, f"{folder}/first_batch=0"):
        return read_archive_stream(
            spark, folder, options.send_interval, options.files_per_trigger
        )
    return read_file_stream(spark, folder, options.files_per_trigger)


def _run_streaming_job(
    job: MessageJob, options: Namespace, pictures: Previews | Galleries | None
) -> None:
    lines = _read_lines(job.spark, options)
    if _is_live_source(options):
        # Spark's own handler would cancel the running trigger, which fails the stream instead of stopping it.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        job.follow(lines, options.interval)
    else:
        job.catch_up(lines)
    job.finish()
    if pictures:
        pictures.export(f"{options.output}/images")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="inkstream", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *groups: ArgumentParser, split: str | None = None
    ) -> ArgumentParser:
        about = {"help": command.__doc__, "description": command.__doc__}
        own = commands.add_parser(command.__name__, parents=groups, **about)
        own.formatter_class = ArgumentDefaultsHelpFormatter
        own.add_argument(
            "--output", required=True, help="the folder for this job's tables"
        )
        own.add_argument("--quiet", action="store_true", help="log no progress")
        if split:
            own.add_argument("--split", default=split, help="the split to read")
        own.set_defaults(command=command)
        return own

    images, model, saved, learning, stream = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    images.add_argument(
        "--images",
        required=True,
        help="a tree of <root>/<class>/<file>, or a .parquet table of files",
    )
    images.add_argument(
        "--any-format",
        action="store_true",
        help="decode a tree with Spark's own image source",
    )
    model.add_argument(
        "--model", choices=BUILT_IN_MODELS, default="cnn", help="the kind of classifier"
    )
    saved.add_argument(
        "--checkpoints",
        required=True,
        help="a run's checkpoints, or a .parquet table of weights",
    )
    saved.add_argument("--tag", default=FINAL_TAG, help="the checkpoint to load")
    learning.add_argument(
        "--learning-rate",
        type=float,
        default=Adam.learning_rate,
        help="the step size of Adam",
    )
    learning.add_argument(
        "--max-epochs",
        type=int,
        default=FitSettings.epochs,
        help="take no steps beyond these",
    )
    learning.add_argument(
        "--seed", type=int, default=0, help="decides the first weights"
    )
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--lines",
        help="a folder with text files under split=<split>, as publish prints it",
    )
    source.add_argument(
        "--socket", metavar="HOST:PORT", help="a producer to connect to"
    )
    stream.add_argument(
        "--watch",
        action="store_true",
        help="keep following the folder when all its files are read",
    )
    stream.add_argument(
        "--files-per-trigger", type=int, help="the most files to pick up at once"
    )
    stream.add_argument(
        "--interval",
        type=int,
        default=WINDOW_SECONDS,
        help="the seconds that make a batch",
    )
    stream.add_argument(
        "--send-interval",
        type=float,
        default=SEND_INTERVAL_SECONDS,
        help="seconds between an archive's lines",
    )
    stream.add_argument(
        "--divisor",
        type=float,
        default=1.0,
        help="a feature x enters as (x / divisor - mean) / std",
    )
    stream.add_argument("--mean", type=float, default=0.5, help="see --divisor")
    stream.add_argument("--std", type=float, default=0.5, help="see --divisor")
    stream.add_argument(
        "--strict", action="store_true", help="fail on a bad line or sample"
    )

    add(ingest, images).add_argument(
        "--strict", action="store_true", help="fail on an unreadable file of a class"
    )
    own = add(publish, images)
    own.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="samples per line"
    )
    own.add_argument(
        "--passes", type=int, default=1, help="how often to repeat each split"
    )
    own.add_argument(
        "--lines-per-file",
        type=int,
        help="by default 16, or up to 64 for a very large archive",
    )
    own.add_argument(
        "--compression",
        choices=["none", "gzip"],
        default="none",
        help="gzip suits a large archive",
    )
    own.add_argument(
        "--shuffle-seed",
        type=int,
        help="mix the classes instead of keeping the order of the folders",
    )
    own = add(fit, images, model, learning)
    own.add_argument(
        "--steps-per-epoch",
        type=int,
        default=FitSettings.steps_per_epoch,
        help="batches in a pass",
    )
    add(classify, images, model, saved)
    own = add(train, stream, model, learning, split="train")
    own.add_argument(
        "--num-samples",
        type=int,
        default=TRAIN_SAMPLES,
        help="the assumed size of an epoch",
    )
    own.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="the assumed size of a batch"
    )
    own.add_argument(
        "--checkpoint-epochs", type=int, default=1, help="epochs between checkpoints"
    )
    own.add_argument(
        "--checkpoint-steps",
        type=int,
        default=CHECKPOINT_STEPS,
        help="steps between those of one epoch",
    )
    own.add_argument(
        "--previews", action="store_true", help="also store a picture of every sample"
    )
    own = add(evaluate, stream, model, saved, split="test")
    own.add_argument(
        "--num-samples",
        type=int,
        default=TEST_SAMPLES,
        help="the assumed total; 0 averages the batches",
    )
    own.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="the assumed size of a batch"
    )
    own.add_argument(
        "--galleries",
        action="store_true",
        help="also keep a sheet of examples per predicted class",
    )
    return parser

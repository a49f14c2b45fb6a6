"""Distributed computation of a batch's loss gradient.

Each task aggregates its partition into one model-sized record. The partial sums are combined by tree
aggregation, so a task receives at most ``FAN_IN`` records per model and the driver receives at most one.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from inkstream.models import Model
from inkstream.models.base import Tensors, cross_entropy
from inkstream.operators.scoring import broadcast_weights, to_model_inputs
from inkstream.operators.tasks import get_total_cores, map_slices

FAN_IN = 16

_TASKS_PER_CORE = 4
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OUTPUT_SCHEMA = "member int, task int, totals binary, prediction int, loss double"


class Totals:
    """Aggregation buffer for the gradient sum, loss sum and confusion matrix of a set of samples."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.gradient_sum = np.zeros(model.size)
        self._tally = np.zeros(1 + model.num_classes**2)

    @property
    def confusion(self) -> np.ndarray:
        """The confusion matrix, with true labels as rows and predictions as columns."""
        return self._tally[1:].reshape(self.model.num_classes, -1)

    @property
    def n(self) -> int:
        """The number of samples."""
        return int(self.confusion.sum())

    @property
    def gradient(self) -> np.ndarray:
        """The gradient of the mean loss."""
        return self.gradient_sum / self.n

    def metrics(self) -> np.ndarray:
        """Return accuracy, loss, precision, recall and F1, as defined and ordered in ``operators.metrics``."""
        correct = self.confusion.diagonal()
        actual = self.confusion.sum(axis=1)
        predicted = self.confusion.sum(axis=0)
        is_present = actual + predicted > 0
        precision, recall = (
            (correct / np.maximum(total, 1))[is_present].mean()
            for total in (predicted, actual)
        )
        f1 = 2 / (1 / precision + 1 / recall) if correct.any() else 0.0
        return np.array(
            [correct.sum() / self.n, self._tally[0] / self.n, precision, recall, f1]
        )

    def add_samples(
        self,
        weights: np.ndarray,
        images: pa.Array,
        labels: pa.Array,
        num_threads: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate the samples' totals at the given weights and return their predictions and losses."""
        tensors = self.model.unflatten(weights)
        grad_sums = self.model.unflatten(self.gradient_sum)
        targets = labels.to_numpy()
        predictions = np.empty(len(targets), np.int32)
        losses = np.empty(len(targets))

        def forward_backward(chunk: slice) -> Tensors:
            logits, backward = self.model.forward(
                tensors, to_model_inputs(images[chunk])
            )
            losses[chunk], grad_logits = cross_entropy(logits, targets[chunk])
            predictions[chunk] = logits.argmax(axis=1)
            return backward(grad_logits)

        thread_rows = max(-(-len(targets) // num_threads), self.model.task_rows // 2, 1)
        for grads in map_slices(
            forward_backward,
            len(targets),
            min(thread_rows, self.model.chunk_rows),
            num_threads,
        ):
            for name, grad in grads.items():
                grad_sums[name] += grad
        np.add.at(self.confusion, (targets, predictions), 1)
        self._tally[0] += losses.sum()
        return predictions, losses

    def pack(self) -> bytes:
        """Serialize the totals to bytes for ``add_packed``."""
        return b"".join((self._tally, self.gradient_sum))

    def add_packed(self, packed: bytes | pa.Buffer) -> None:
        """Merge serialized totals for the same model into this buffer."""
        self._tally += np.frombuffer(packed, np.float64, len(self._tally))
        self.gradient_sum += np.frombuffer(
            packed, np.float64, offset=self._tally.nbytes
        )


class GradientPass:
    """A forward and backward pass over samples (``image``, ``label``) for one or more weight vectors.

    ``num_tasks`` caps the number of partial sums and defaults to a few per core. With ``keep_predictions``,
    the same pass also produces ``predictions``, which stay cached until the pass is closed.
    ``weights`` is either a sequence to broadcast or a callable that each task uses to fetch a single vector.
    """

    def __init__(
        self,
        samples: DataFrame,
        model: Model,
        weights: Sequence[np.ndarray] | Callable[[], np.ndarray],
        num_tasks: int | None = None,
        keep_predictions: bool = False,
    ) -> None:
        self._tasks = num_tasks or _TASKS_PER_CORE * get_total_cores(
            samples.sparkSession
        )
        self._shared = broadcast = (
            None
            if callable(weights)
            else broadcast_weights(samples.sparkSession, weights)
        )
        fetch_weights = None if broadcast else weights
        self._cached = keep_predictions
        extra_fields = [
            StructField(field.name, field.dataType)
            for field in samples.schema
            if field.name != "image"
        ]
        schema = StructType([*StructType.fromDDL(_OUTPUT_SCHEMA), *extra_fields])
        self._sums = codec = _TotalsCodec(
            model, len(weights) if broadcast else 1, to_arrow_schema(schema)
        )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            member_totals = codec.zeros()
            vectors = broadcast.value if broadcast else [fetch_weights()]
            for batch in batches:
                for member, (totals, vector) in enumerate(zip(member_totals, vectors)):
                    prediction, loss = totals.add_samples(
                        vector, batch["image"], batch["label"]
                    )
                    if keep_predictions:
                        extras = {
                            field.name: batch[field.name] for field in extra_fields
                        }
                        yield codec.rows(
                            member=np.full(len(loss), member),
                            prediction=prediction,
                            loss=loss,
                            **extras,
                        )
            yield from codec.pack(member_totals)

        self._output = samples.coalesce(self._tasks).mapInArrow(
            aggregate_partition, schema
        )
        if keep_predictions:
            self._output.persist()

    def totals(self) -> list[Totals]:
        """Run the pass and return the totals over all samples for each weight vector."""
        return self.conclude(lambda *member_totals: list(member_totals))

    def conclude[Result](self, result_fn: Callable[..., Result]) -> Result:
        """Run the pass and return ``result_fn`` applied to all members' ``Totals`` in the final aggregation task."""
        codec = self._sums
        schema = self._output.schema
        num_tasks = self._tasks
        partials = (
            self._output.where(col("totals").isNotNull())
            if self._cached
            else self._output
        )
        while num_tasks > FAN_IN:
            num_tasks = -(-num_tasks // FAN_IN)
            partials = partials.repartitionById(num_tasks, "task")
            partials = partials.mapInArrow(
                lambda batches: codec.pack(codec.add_up(batches)), schema
            )

        def finalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"result": [cloudpickle.dumps(result_fn(*codec.add_up(batches)))]}
            )

        conf = partials.sparkSession.conf
        previous_cleanup = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows = (
                (partials.repartition(1) if num_tasks > 1 else partials)
                .mapInArrow(finalize, "result binary")
                .collect()
            )
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        return pickle.loads(rows[0].result) if rows else result_fn(*codec.zeros())

    def predictions(self) -> DataFrame:
        """Return the ``prediction`` and ``loss`` per sample and ``member``, with all input columns except ``image``."""
        return self._output.where(col("prediction").isNotNull()).drop("totals")

    def close(self) -> None:
        """Unpersist the cached predictions and destroy the broadcast weights."""
        if self._cached:
            self._output.unpersist()
        if self._shared:
            self._shared.destroy()


def sum_gradients(
    samples: DataFrame,
    model: Model,
    weights: Sequence[np.ndarray],
    num_tasks: int | None = None,
) -> list[Totals]:
    """Return the ``Totals`` over all samples for each weight vector."""
    with closing(GradientPass(samples, model, weights, num_tasks)) as gradient_pass:
        return gradient_pass.totals()


@dataclass(frozen=True)
class _TotalsCodec:
    """Converts ``Totals`` to and from Arrow rows for exchange between tasks."""

    model: Model
    members: int
    schema: pa.Schema

    def zeros(self) -> list[Totals]:
        return [Totals(self.model) for _ in range(self.members)]

    def rows(self, **columns: Sequence) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["member"]))
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in self.schema.names}
        ).cast(self.schema)

    def pack(self, member_totals: list[Totals]) -> Iterator[pa.RecordBatch]:
        for member, totals in enumerate(member_totals):
            if totals.n:
                yield self.rows(
                    member=[member],
                    task=[TaskContext.get().partitionId()],
                    totals=[totals.pack()],
                )

    def add_up(self, batches: Iterable[pa.RecordBatch]) -> list[Totals]:
        """Merge partial sums in task order, so floating-point rounding does not depend on arrival order."""
        member_totals = self.zeros()
        records = (
            record
            for batch in batches
            for record in zip(batch["task"], batch["member"], batch["totals"])
        )
        for _, member, packed in sorted(records, key=lambda record: record[0].as_py()):
            member_totals[member.as_py()].add_packed(packed.as_buffer())
        return member_totals

"""Test that streaming jobs match batch results regardless of micro-batch boundaries, late data or restarts.

All messages and change events are synthetic, and all failures are injected.
"""

import math
import re

import numpy as np
import pytest
from inkstream.models import LinearSoftmax
from inkstream.operators.transforms import Normalize, PerImageTransform
from inkstream.session import RUNTIME_SETTINGS
from inkstream.sources.lines import read_file_stream, read_socket_stream, write_lines
from inkstream.streaming.base import Intake
from inkstream.streaming.files import FileClassifier
from inkstream.streaming.monitors import (
    ArrivalMonitor,
    ClassMonitor,
    ConfusionMonitor,
    RunMonitor,
    WindowMonitor,
)
from inkstream.streaming.samples import Preprocessor, Scorer
from tests.support import made_up, plain
from tests.support.compare import assert_rows_match
from tests.support.made_up import LandingZone, make_file_change, make_message

INITIAL_CLASSIFIER = made_up.classifier(LinearSoftmax())
WEIGHTS = made_up.get_tensors(INITIAL_CLASSIFIER)

# The second micro-batch adds to an open window. The third has late data for an already trained window and an empty one.
MICRO_BATCHES = [
    [
        make_message(1, 0, [0, 1]),
        make_message(2, 4, [2], feed_id=2),
        make_message(3, 5, [3] * 11),
        make_message(4, 17, [1, 2]),
    ],
    [
        make_message(5, 16, [0], feed_id=2),
        make_message(6, 21, [3, 3]),
        make_message(7, 25, []),
        make_message(8, 29, [1]) | {"line": "ping"},
    ],
    [
        make_message(9, 4.5, [3, 0]),
        make_message(10, 9, [2]),
        make_message(11, 33, [0, 1], feed_id=2),
        make_message(12, 2, [1] * 7, feed_id=3),
    ],
]
SAMPLES = plain.parse_valid_samples([line for batch in MICRO_BATCHES for line in batch])
SCORED = plain.score(WEIGHTS, SAMPLES)
HISTORY_COLUMNS = (
    "step",
    "window_start",
    "n",
    "accuracy",
    "loss",
    "f1",
    "smooth_loss",
    "weight_norm",
    "weight_shift",
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path, "message_lines")


def run_with_failure(job_factory, landing, batches):
    """Inject a failure after the second micro-batch's writes to force a replay, then finish with a new job instance."""
    job = job_factory()
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("made-up failure")

    job.process = process_then_fail
    with pytest.raises(Exception, match="made-up failure"):
        job.catch_up(landing.deliver(*batches[:2]))
    return job_factory().drain(landing.deliver(*batches[2:]))


def test_preprocessor_writes_each_sample_exactly_once(spark, landing, output):
    config = Intake(
        transforms=[PerImageTransform(np.transpose), Normalize(0.25, 2, divisor=4)],
        deduplicate=True,
    )
    batches = [*MICRO_BATCHES[:2], MICRO_BATCHES[1] + MICRO_BATCHES[2] * 2, []]
    job = run_with_failure(
        lambda: Preprocessor(spark, output, config), landing, batches
    )
    expected = [
        row
        | {
            "image": (
                (row["features"].reshape(32, 32).T.ravel() / 4 - 0.25) / 2
            ).tolist()
        }
        for row in SAMPLES
    ]
    assert_rows_match(job.samples(), expected, "message_id pos")
    assert [
        (row.message_id, row.reason, row.raw) for row in job.quarantined().collect()
    ] == [(8, "bad_line", "ping")]


def test_scorer_writes_each_prediction_exactly_once(spark, landing, output):
    job = run_with_failure(
        lambda: Scorer(spark, output, INITIAL_CLASSIFIER), landing, MICRO_BATCHES
    )
    assert_rows_match(job.predictions(), SCORED, "message_id pos")


def test_empty_windows_do_not_advance_step(spark, landing, output):
    counts_df = run_with_failure(
        lambda: ArrivalMonitor(spark, output), landing, MICRO_BATCHES
    ).counts()
    actual = [
        tuple(row)
        for row in counts_df.orderBy("window_start")
        .select("n_lines", "n_samples", "step")
        .collect()
    ]
    assert actual == [
        (2, 9, 1),
        (3, 14, 2),
        (1, 1, 3),
        (2, 3, 4),
        (1, 2, 5),
        (1, 0, 5),
        (1, 0, 5),
        (1, 2, 6),
    ]


def test_stale_put_does_not_overwrite_or_restore_file(spark, tmp_path, output):
    old_png = made_up.make_glyph_png(1)
    new_png = made_up.make_glyph_png(2)
    inserts = [
        make_file_change(i, path, 1, old_png)
        for i, path in enumerate(["kept", "replaced", "deleted", "spoilt"])
    ]
    changes = [
        make_file_change(11, "replaced", 1, new_png),
        make_file_change(12, "deleted", 5, None),
        make_file_change(13, "spoilt", 5, b"?"),
    ]
    stale_changes = [
        *inserts,
        make_file_change(21, "replaced", 0, old_png),
        make_file_change(22, "deleted", 4, new_png),
    ]
    landing = LandingZone(spark, tmp_path, "file_changes")
    job = run_with_failure(
        lambda: FileClassifier(spark, output, INITIAL_CLASSIFIER),
        landing,
        [inserts, changes, stale_changes],
    )
    expected_files = [
        inserts[0] | {"pixels": made_up.make_glyph(1)},
        changes[0] | {"pixels": made_up.make_glyph(2)},
    ]
    assert_rows_match(
        job.predictions(),
        plain.score(WEIGHTS, [plain.with_input(row) for row in expected_files]),
        "path",
    )
    assert [row.change_id for row in job.quarantined().collect()] == [13]


@pytest.mark.parametrize("monitor", [ConfusionMonitor, WindowMonitor])
def test_monitor_deduplicates_outputs_regardless_of_lateness(
    spark, tmp_path, output, monitor
):
    def make_model_output(score_id, days, label):
        return dict(
            score_id=score_id,
            run_id=1,
            scored_at=made_up.timestamp_at(86_400 * days),
            label=label,
            logits=[0.0] * 39,
        )

    old_row = make_model_output(1, 0, 0)
    new_row = make_model_output(3, 90, 0)
    batches = [
        [old_row, make_model_output(2, 0, None), old_row],
        [new_row],
        [old_row, make_model_output(4, 0, 5), new_row],
    ]
    job = run_with_failure(
        lambda: monitor(spark, output),
        LandingZone(spark, tmp_path, "scored_samples"),
        batches,
    )
    if monitor is ConfusionMonitor:
        assert sorted(map(tuple, job.counts().collect())) == [
            (1, 0, 0, 2),
            (1, 5, 0, 1),
        ]
    else:
        assert [
            (row.n, row.accuracy)
            for row in job.metrics().orderBy("window_start").collect()
        ] == [(2, 0.5), (1, 1)]


def test_run_status_excludes_superseded_log_entries(spark, tmp_path, output):
    def make_log_entry(run_id, batch_id, seconds, n, loss):
        return {
            "run_id": run_id,
            "batch_id": batch_id,
            "logged_at": made_up.timestamp_at(seconds),
            "n": n,
            "loss": loss,
        }

    batches = [
        [
            make_log_entry(1, 1, 1, 5, math.nan),
            make_log_entry(1, 9, 1, 5, 8.0),
            make_log_entry(2, 1, 1, 5, 1.0),
            make_log_entry(3, 1, 1, 7, None),
        ],
        [make_log_entry(1, 1, 2, 6, 1.0), make_log_entry(1, 2, 2, 4, 2.0)],
        [
            make_log_entry(1, 9, 3, 0, 8.0),
            make_log_entry(1, 2, 0, 9, 9.0),
            make_log_entry(2, 1, 3, 0, 1.0),
        ],
    ]
    job = run_with_failure(
        lambda: RunMonitor(spark, output),
        LandingZone(spark, tmp_path, "metric_history"),
        batches,
    )
    status_df = job.status().select(
        "run_id", "n_steps", "samples_seen", "last_batch_id", "smooth_loss"
    )
    assert sorted(map(tuple, status_df.collect())) == [
        (1, 2, 10, 2, 1.5),
        (3, 1, 7, 1, None),
    ]
    for table in ("history", "status"):
        assert (
            spark.read.parquet(f"{output}/{table}").where("run_id = 3").count() == 1
        ), "an untouched run stays"


@pytest.mark.parametrize("monitor", [ConfusionMonitor, WindowMonitor])
def test_monitor_in_default_session_uses_rocksdb_state_store_and_no_python_udfs(
    spark, tmp_path, monitor
):
    session = spark.newSession()
    assert all(session.conf.get(name, None) is None for name in RUNTIME_SETTINGS)
    session.conf.set("spark.sql.inMemoryColumnarStorage.batchSize", "7")
    outputs_df = LandingZone(session, tmp_path, "scored_samples").deliver([])
    query = monitor(session, str(tmp_path / "output")).start(
        outputs_df, interval_seconds=0
    )
    try:
        query.processAllAvailable()
        assert not re.search("Python|Pandas|Arrow", query._jsq.explainInternal(False))
        assert all(
            "rocksdbGetCount" in state.customMetrics
            for state in query.lastProgress.stateOperators
        )
        assert len(query.lastProgress.stateOperators) == 2
    finally:
        query.stop()
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "256"
    assert (
        session.conf.get("spark.sql.inMemoryColumnarStorage.batchSize") == "7"
    ), "the owner's own setting stands"


def test_text_files_added_between_runs_are_counted_once(spark, tmp_path, output):
    lines_dir = str(tmp_path / "lines")
    special_char_split = "hold out/é+%23"
    for splits in (["train", special_char_split], ["train", "train", ""]):
        lines = [make_message(1, 0, [2]) | {"split": split} for split in splits] + [
            {"split": "train", "line": ""}
        ]
        write_lines(made_up.make_df(spark, "message_lines", lines), lines_dir)
        job = ClassMonitor(spark, output).catch_up(read_file_stream(spark, lines_dir))
    mean = np.mean(made_up.make_glyph(2, 100)) / 255
    counts = {"train": 3, special_char_split: 1, "": 1}
    expected = [
        {"split": split, "label": 2, "n": n, "mean_feature": mean}
        for split, n in counts.items()
    ]
    assert_rows_match(job.counts(), expected, "split label")


def test_socket_stream_matches_message_lines_schema(spark):
    lines_df = read_socket_stream(spark, "producer.invalid", 8000)
    assert lines_df.dtypes == made_up.make_df(spark, "message_lines", []).dtypes
    assert Intake().screen(lines_df).isStreaming

"""Check that queries match their SQL equivalents, including when groups are split into blocks."""

import pytest

from inkstream.plans import (
    checkpoints,
    evaluation,
    evaluation_sql,
    history,
    tensors,
)
from tests.support.compare import run_sql


def test_loss_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    sql = f"""
    WITH {evaluation_sql.VALID_OUTPUTS_CTES} SELECT label, list(loss ORDER BY loss) AS losses FROM valid GROUP BY label
    """
    losses_by_label = {row["label"]: row["losses"] for row in run_sql(sql, data_dir)}
    actual = evaluation.loss_quantiles(spark, data_dir).collect()
    assert {row.label: row.n for row in actual} == {
        label: len(losses) for label, losses in losses_by_label.items()
    }
    for row in actual:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, loss in enumerate(losses_by_label[row.label], start=1)
                if abs(loss - estimate) < 1e-9
            ]
            assert any(
                abs(rank - quantile * row.n) <= 0.001 * row.n + 1 for rank in ranks
            )

"""Reference SQL for the final state of the streaming monitors."""

from inkstream.plans.evaluation_sql import VALID_OUTPUTS_CTES, build_summary_metrics_sql
from inkstream.plans.history_sql import STEPS

STREAM_CONFUSION = f"WITH {VALID_OUTPUTS_CTES} SELECT run_id, label, prediction, count(*) AS n FROM valid GROUP BY ALL"

STREAM_WINDOW_METRICS = f"""
WITH {VALID_OUTPUTS_CTES},
windowed AS (SELECT *, time_bucket(INTERVAL 4 SECOND, scored_at) AS window_start FROM valid)
{build_summary_metrics_sql("windowed", "run_id, window_start")}
"""

STREAM_RUNNING_METRICS = f"""
SELECT run_id, count(*) AS n_steps, sum(n)::BIGINT AS samples_seen, max(batch_id) AS last_batch_id,
       avg(accuracy) AS smooth_accuracy, avg(loss) AS smooth_loss, avg(macro_precision) AS smooth_precision,
       avg(macro_recall) AS smooth_recall, avg(f1) AS smooth_f1
FROM {STEPS}
GROUP BY run_id
"""

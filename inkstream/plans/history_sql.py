"""Reference SQL for the queries on training logs."""

HISTORY_UPSERT = """
SELECT * FROM metric_history
QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY logged_at DESC) = 1
"""

STEPS = f"""(
SELECT entries.*, row_number() OVER (PARTITION BY run_id ORDER BY batch_id) AS step,
       if(num_samples > 0, num_samples, 50000) // if(batch_size > 0, batch_size, 64) + 1 AS epoch_length,
       if(ckpt_interval_batch > 0, ckpt_interval_batch, 1000) AS checkpoint_steps
FROM ({HISTORY_UPSERT}) entries LEFT JOIN run_configs USING (run_id)
WHERE n > 0
)"""

RUNNING_METRICS = f"""
SELECT run_id, step, batch_id, avg(accuracy) OVER so_far AS smooth_accuracy, avg(loss) OVER so_far AS smooth_loss,
       avg(macro_precision) OVER so_far AS smooth_precision, avg(macro_recall) OVER so_far AS smooth_recall,
       avg(f1) OVER so_far AS smooth_f1
FROM {STEPS}
WINDOW so_far AS (PARTITION BY run_id ORDER BY step)
"""

PROGRESS_LOG = f"""
SELECT run_id, step, batch_id, n, step // epoch_length AS epoch, step % epoch_length AS batch_count,
       sum(n) OVER (PARTITION BY run_id ORDER BY step)::BIGINT AS samples_seen,
       'epoch: ' || epoch || ' | batch: ' || batch_count AS log_line
FROM {STEPS}
"""

CHECKPOINT_TAGS = f"""
SELECT run_id, step, batch_id,
       'epoch-' || step // epoch_length || if(step % epoch_length = 0, '', '-batch-' || step % epoch_length) AS tag
FROM {STEPS}
WHERE step % epoch_length % checkpoint_steps = 0
"""

EPOCH_SUMMARY = f"""
SELECT run_id, (step - 1) // epoch_length + 1 AS epoch, count(*) AS n_steps, sum(n)::BIGINT AS n,
       count(*) = max(epoch_length) AS complete,
       sum(n * accuracy) / sum(n) FILTER (accuracy IS NOT NULL) AS accuracy,
       sum(n * loss) / sum(n) FILTER (loss IS NOT NULL) AS loss
FROM {STEPS}
GROUP BY 1, 2
"""

BEST_EPOCH = f"""
SELECT run_id, epoch, 'epoch-' || epoch AS tag, loss, count(*) OVER (PARTITION BY run_id) AS n_candidates
FROM ({EPOCH_SUMMARY})
WHERE complete AND isfinite(loss)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(loss, 9), epoch) = 1
"""

CHECKPOINT_SERIES = f"""
WITH covered AS (
    SELECT * FROM {STEPS}
    QUALIFY step <= 5 * epoch_length AND max(step) OVER (PARTITION BY run_id) >= 5 * epoch_length
)
SELECT *, avg(raw) OVER (PARTITION BY run_id, metric ORDER BY step) AS smooth
FROM (
    SELECT run_id, step, unnest(['accuracy', 'loss', 'macro_precision', 'macro_recall', 'f1']) AS metric,
           unnest([accuracy, loss, macro_precision, macro_recall, f1]) AS raw
    FROM covered
)
"""

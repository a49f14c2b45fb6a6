"""Reference SQL for the queries on logged model outputs."""

_DECODED_CTES = """
names AS (SELECT label, class_name FROM glyph_classes WHERE NOT is_alias),
outputs AS (SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM scored_samples),
scorable AS (
    SELECT *, list_max(logits) AS top FROM outputs
    WHERE len(logits) = 39 AND len(list_filter(logits, lambda z: isfinite(z))) = 39
),
decoded AS (
    SELECT *, (list_position(logits, top) - 1)::INT AS prediction,
           CASE WHEN label BETWEEN 0 AND 38
                THEN top - logits[label + 1] + ln(list_sum(list_transform(logits, lambda z: exp(z - top))))
           END AS loss
    FROM scorable
)"""

VALID_OUTPUTS_CTES = (
    f"{_DECODED_CTES}, valid AS (SELECT * FROM decoded WHERE label BETWEEN 0 AND 38)"
)


def build_class_metrics_sql(source: str, group_by: str) -> str:
    """Build a query for the counts, precision and recall of each class present in a group."""
    return f"""
    SELECT {group_by}, class, count(*) FILTER (label = class) AS n_actual,
           count(*) FILTER (prediction = class) AS n_predicted, count(*) FILTER (label = prediction) AS n_correct,
           sum(loss) FILTER (label = class) AS loss_sum,
           n_correct / greatest(n_predicted, 1) AS class_precision, n_correct / greatest(n_actual, 1) AS class_recall
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM {source})
    GROUP BY {group_by}, class
    """


def build_summary_metrics_sql(source: str, group_by: str) -> str:
    """Build a query for each group's sample count, accuracy, loss, macro precision, macro recall and F1."""
    return f"""
    SELECT {group_by}, sum(n_actual)::BIGINT AS n, sum(n_correct) / n AS accuracy, sum(loss_sum) / n AS loss,
           avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall,
           coalesce(2 * macro_precision * macro_recall / nullif(macro_precision + macro_recall, 0), 0) AS f1
    FROM ({build_class_metrics_sql(source, group_by)})
    GROUP BY {group_by}
    """


_BATCHES_CTES = f"""
{VALID_OUTPUTS_CTES},
batches AS (
    SELECT metrics.*, if(batch_size > 0, batch_size, 64) AS size, (10000 // size)::INT AS total_batches,
           nullif(total_batches, 0) AS divisor
    FROM ({build_summary_metrics_sql("valid", "run_id, batch_id")}) metrics LEFT JOIN run_configs USING (run_id)
)"""

DECODE_PREDICTIONS = f"""
WITH {_DECODED_CTES}
SELECT score_id, prediction, predicted.class_name AS predicted_class, actual.class_name AS true_class,
       prediction = actual.label AS correct, loss
FROM decoded
JOIN names predicted ON predicted.label = prediction
LEFT JOIN names actual ON actual.label = decoded.label
"""

BATCH_METRICS = f"WITH {VALID_OUTPUTS_CTES} {build_summary_metrics_sql('valid', 'run_id, batch_id')}"

POOLED_METRICS = f"""
WITH {VALID_OUTPUTS_CTES}
SELECT run_id, coalesce(n, 0) AS n, total - coalesce(n, 0) AS n_invalid,
       accuracy, loss, macro_precision, macro_recall, f1
FROM (SELECT run_id, count(*) AS total FROM outputs GROUP BY run_id)
LEFT JOIN ({build_summary_metrics_sql("valid", "run_id")}) USING (run_id)
"""

CLASS_METRICS = f"""
WITH {VALID_OUTPUTS_CTES}
SELECT run_id, label, class_name, n_actual, n_predicted, n_correct, class_precision, class_recall
FROM ({build_class_metrics_sql("valid", "run_id")}) JOIN names ON label = class
"""

CONFUSION_MATRIX = f"""
WITH {VALID_OUTPUTS_CTES},
cells AS (SELECT run_id, label, prediction, count(*) AS n FROM valid GROUP BY ALL),
slots AS (
    SELECT run_id, (cell // 39)::INT AS label, cell % 39 AS prediction
    FROM (SELECT run_id, unnest(range(39 * 39)) AS cell FROM valid GROUP BY run_id)
)
SELECT run_id, label, class_name, list(coalesce(n, 0) ORDER BY prediction) AS counts,
       sum(coalesce(n, 0))::BIGINT AS n
FROM slots LEFT JOIN cells USING (run_id, label, prediction) JOIN names USING (label)
GROUP BY run_id, label, class_name
"""

TOP_CONFUSIONS = f"""
WITH {VALID_OUTPUTS_CTES},
cells AS (
    SELECT coalesce(model_name, 'unknown') AS model_name, label, prediction, count(*) AS n
    FROM valid LEFT JOIN run_configs USING (run_id) GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY model_name, label) AS share FROM cells)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY n DESC, shares.label, prediction)::INT AS place,
       actual.class_name AS true_class, predicted.class_name AS predicted_class, n, share
FROM shares
JOIN names actual ON actual.label = shares.label
JOIN names predicted ON predicted.label = prediction
WHERE shares.label <> prediction
QUALIFY place <= 10
"""

CUMULATIVE_TEST_SCORES = f"""
WITH {_BATCHES_CTES}
SELECT run_id, batch_id, count(*) OVER so_far AS step, total_batches,
       sum(accuracy) OVER so_far / divisor AS test_accuracy, sum(loss) OVER so_far / divisor AS test_loss,
       sum(macro_precision) OVER so_far / divisor AS test_precision,
       sum(macro_recall) OVER so_far / divisor AS test_recall, sum(f1) OVER so_far / divisor AS test_f1,
       avg(accuracy) OVER so_far AS mean_accuracy
FROM batches
WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_id)
"""

EVALUATION_REPORT = f"""
WITH {_BATCHES_CTES}
SELECT run_id, 'test-scores-' || size || '.txt' AS file_name,
       sum(accuracy) / divisor AS test_accuracy, sum(loss) / divisor AS test_loss,
       sum(macro_precision) / divisor AS test_precision, sum(macro_recall) / divisor AS test_recall,
       sum(f1) / divisor AS test_f1, sum(n)::BIGINT AS n, sum(round(accuracy * n))::BIGINT AS n_correct
FROM batches GROUP BY run_id, size, divisor
"""

COSTLIEST_ERRORS = f"""
WITH {VALID_OUTPUTS_CTES}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY round(loss, 9) DESC, score_id)::INT AS place,
       score_id, label, prediction, loss
FROM valid WHERE label <> prediction
QUALIFY place <= 10
"""

EXAMPLES_PER_CLASS = f"""
WITH {VALID_OUTPUTS_CTES},
examples AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY run_id, prediction ORDER BY score_id) <= 10
)
SELECT run_id, prediction, list(score_id ORDER BY score_id) AS score_ids,
       'Predicted: ' || predicted.class_name || ' | True: ['
           || string_agg('''' || actual.class_name || '''', ', ' ORDER BY score_id) || ']' AS title,
       'predicted_class_' || CASE predicted.class_name
           WHEN '@' THEN 'at' WHEN '#' THEN 'hash' WHEN '$' THEN 'dollar' WHEN '&' THEN 'and'
           ELSE predicted.class_name
       END || '.png' AS file_name
FROM examples
JOIN names actual ON actual.label = examples.label
JOIN names predicted ON predicted.label = prediction
GROUP BY run_id, prediction, predicted.class_name
"""

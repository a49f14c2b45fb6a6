"""SQL equivalents of the checkpoint queries."""

CHECKPOINT_LOAD = """
WITH layouts(model_name, tensor, expected_shape) AS (VALUES
    ('cnn', 'conv1.weight', [32, 1, 3, 3]), ('cnn', 'conv1.bias', [32]),
    ('cnn', 'conv2.weight', [64, 32, 3, 3]), ('cnn', 'conv2.bias', [64]),
    ('cnn', 'fc1.weight', [128, 4096]), ('cnn', 'fc1.bias', [128]),
    ('cnn', 'fc2.weight', [39, 128]), ('cnn', 'fc2.bias', [39]),
    ('linear', 'fc.weight', [39, 1024]), ('linear', 'fc.bias', [39])
),
expected AS (SELECT * FROM (SELECT DISTINCT model_name, tag FROM model_weights) JOIN layouts USING (model_name)),
judged AS (
    SELECT model_name, tag, tensor, CASE
        WHEN shape IS NULL THEN 'missing'
        WHEN expected_shape IS NULL THEN 'unexpected'
        WHEN shape IS DISTINCT FROM expected_shape THEN 'bad_shape'
        WHEN len(weights) <> list_product(shape) THEN 'bad_count'
        WHEN len(list_filter(weights, lambda w: isfinite(w))) < len(weights) THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM expected FULL JOIN model_weights USING (model_name, tag, tensor)
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY model_name, tag) AS loadable FROM judged
"""

CHECKPOINT_SAVE = f"""
WITH saved AS (
    SELECT model_name, tag, tensor, shape, len(weights) AS n_values,
           list_sum(list_transform(weights, lambda w, j: j * abs(w::DOUBLE))) AS checksum
    FROM model_weights JOIN ({CHECKPOINT_LOAD}) USING (model_name, tag, tensor)
    WHERE loadable
)
SELECT * FROM saved WHERE (model_name, tag) <> ('cnn', 'latest')
UNION ALL
SELECT * REPLACE ('latest' AS tag) FROM saved WHERE model_name = 'cnn' AND tag = 'epoch-5'
"""

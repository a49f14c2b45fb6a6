"""Reference SQL for the batching queries."""

from inkstream.plans.tensors_sql import SCORABLE_SAMPLES

_RANKED = f"""(
SELECT *, row_number() OVER (PARTITION BY split ORDER BY sample_id) - 1 AS seq,
       count(*) OVER (PARTITION BY split) AS total
FROM {SCORABLE_SAMPLES} WHERE label BETWEEN 0 AND 38
)"""

EPOCH_REPEAT = f"""
SELECT epoch, sample_id, label, epoch * ((total + 63) // 64) + seq // 64 AS batch_id, (seq % 64)::INT AS pos
FROM (SELECT sample_id, label, seq, total, unnest(range(10))::INT AS epoch FROM {_RANKED} WHERE split = 'train')
"""

MESSAGE_ENCODE = f"""
SELECT split, seq // 64 AS batch_id, (seq % 64)::INT AS pos, label,
       list_sum(list_transform(pixels, lambda p, j: p * j))::BIGINT AS checksum
FROM {_RANKED}
"""

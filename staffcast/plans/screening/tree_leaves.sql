-- The leaves of depth-3 Gini trees on three samples: the features in all months, the features
-- before 2019, and the provider measures.
-- uses: labelled_values, training_measures
WITH RECURSIVE samples AS (
    SELECT 'all' AS sample, feature, label, value, label_value FROM labelled_values
    UNION ALL
    SELECT 'early', feature, label, value, label_value FROM labelled_values WHERE post_pd < 201901
    UNION ALL
    SELECT 'measures', measure, 'target', value, target FROM training_measures
), grown AS (
    SELECT 0 AS depth, 0 AS node, sample, feature, label, value,
           count(*)::DOUBLE AS n, sum(label_value)::DOUBLE AS pos
    FROM samples GROUP BY ALL
    UNION ALL (
        WITH sides AS (
            SELECT *, sum(n) OVER up AS nl, sum(pos) OVER up AS pl,
                   sum(n) OVER whole - nl AS nr, sum(pos) OVER whole - pl AS pr
            FROM grown WHERE depth < 3
            WINDOW whole AS (PARTITION BY sample, feature, label, node),
                   up AS (PARTITION BY sample, feature, label, node ORDER BY value)
        ), costs AS (
            SELECT *, if(nr > 0 AND pl + pr > 0 AND pl + pr < nl + nr,
                         pl * (nl - pl) / nl + pr * (nr - pr) / nr, NULL) AS cost,
                   min(cost) OVER (PARTITION BY sample, feature, label, node) AS best
            FROM sides
        )
        SELECT depth + 1,
               2 * node + if(value > min(value) FILTER (cost <= best * (1 + 1e-12)) OVER (
                   PARTITION BY sample, feature, label, node), 1, 0),
               sample, feature, label, value, n, pos
        FROM costs)
), leaves AS (
    SELECT sample, feature, label, node, min(value) AS low, max(value) AS high,
           sum(n)::BIGINT AS n, sum(pos)::BIGINT AS positives
    FROM grown WHERE depth = 3 GROUP BY ALL
)
SELECT sample, feature, label, (row_number() OVER up)::INT AS leaf_no,
       (lag(high) OVER up + low) / 2 AS lower_bound, (high + lead(low) OVER up) / 2 AS upper_bound,
       n, positives, positives / n AS probability
FROM leaves
WINDOW whole AS (PARTITION BY sample, feature, label),
       up AS (PARTITION BY sample, feature, label ORDER BY node)
QUALIFY sum(positives) OVER whole BETWEEN 1 AND sum(n) OVER whole - 1

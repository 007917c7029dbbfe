WITH cells AS (SELECT * FROM mart_cells WHERE is_train),
sorted AS (
    SELECT feature, count(*) AS n, list(number ORDER BY number) AS numbers
    FROM cells WHERE number IS NOT NULL GROUP BY feature
),
cuts AS (SELECT feature, [numbers[(k * n + 19) // 20] FOR k IN range(1, 20)] AS q FROM sorted),
layout AS (
    SELECT feature, [q[k] FOR k IN range(1, 20) IF k = 1 OR q[k] - q[k - 1] > 1e-9 * abs(q[k])] AS edges FROM cuts
),
counts AS (
    SELECT feature,
        CASE
            WHEN number IS NULL THEN coalesce(text, '__NA__')
            ELSE len([edge FOR edge IN edges IF number - edge > 1e-9 * abs(edge)])::VARCHAR
        END AS bin,
        count(*) FILTER (target = 0) AS goods,
        count(*) FILTER (target = 1) AS bads
    FROM cells LEFT JOIN layout USING (feature) GROUP BY ALL
),
shares AS (
    SELECT *, if(goods = 0 OR bads = 0, 0.5, 0)::DOUBLE AS padding,
        (goods + padding) / nullif(sum(goods) OVER (PARTITION BY feature), 0) AS g,
        (bads + padding) / nullif(sum(bads) OVER (PARTITION BY feature), 0) AS b
    FROM counts
)
SELECT feature, bin, goods, bads, bads / (goods + bads) AS default_rate, ln(g / b) AS woe, (g - b) * woe AS iv
FROM shares

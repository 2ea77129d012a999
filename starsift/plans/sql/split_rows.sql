-- uses: labelled_rows
WITH sizes AS (
    SELECT source, label, count(*) AS m, sum(count(*)) OVER (PARTITION BY source) AS n FROM labelled_rows
    GROUP BY source, label
), shares AS (SELECT *, (n + 4) // 5 AS n_test, n_test * m // n AS whole, n_test * m % n AS remainder FROM sizes),
quotas AS (
    SELECT source, label, whole + (row_number() OVER (PARTITION BY source ORDER BY remainder DESC, label)
                                   <= n_test - sum(whole) OVER (PARTITION BY source))::INT AS quota
    FROM shares
)
SELECT source, id, label,
    if(row_number() OVER (PARTITION BY source, label ORDER BY md5('42:' || id), id) <= quota, 'test', 'train') AS split
FROM labelled_rows JOIN quotas USING (source, label)

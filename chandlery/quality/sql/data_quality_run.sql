-- uses: dq_freshness, dq_model_tests, dq_row_count
WITH steps(step_no, check_name, violations) AS (
    SELECT 1, 'freshness', count(*) FROM dq_freshness
    UNION ALL SELECT 2, 'model_tests', coalesce(sum(failed_rows), 0)::BIGINT FROM dq_model_tests
    UNION ALL SELECT 3, 'row_count', count(*) FROM dq_row_count
)
SELECT *, CASE WHEN sum(violations) OVER (ORDER BY step_no) > violations THEN 'blocked'
               WHEN violations > 0 THEN 'failed' ELSE 'passed' END AS status
FROM steps

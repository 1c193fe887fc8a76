-- Forms (by number) each form draws dynamic choices from, directly or through others, with the fewest links.
WITH RECURSIVE checked_f AS (
    SELECT line_no, batch_no, exported_at, source, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM form_exports
), enveloped_f AS (
    SELECT line_no, batch_no, exported_at, source, raw_json, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                THEN json_extract_string(raw_json, '$._id."$oid"') END END AS doc_id,
           coalesce(CASE WHEN is_obj THEN CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END,
                    CASE WHEN is_obj THEN CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END) AS version,
           CASE WHEN is_obj THEN coalesce(lower(trim(source)) = 'fieldsurvey-forms', false)
                AND coalesce(json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                             AND length(json_extract_string(raw_json, '$._id."$oid"')) > 0, false)
                ELSE false END AS valid
    FROM checked_f
), ranked_f AS (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY version DESC NULLS LAST, exported_at DESC, line_no DESC) AS rn
    FROM enveloped_f WHERE valid
), current_docs_f AS (
    SELECT doc_id, version, line_no, exported_at, raw_json FROM ranked_f WHERE rn = 1
), nums AS (
    SELECT doc_id, CASE WHEN json_type(raw_json, '$.formId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.formId') AS INTEGER) END AS n, raw_json FROM current_docs_f
), targets AS (
    SELECT nums.n AS a, CASE WHEN json_type(json_extract(nums.raw_json, '$.getDynamicOption[' || g.i || ']'), '$.formId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(json_extract(nums.raw_json, '$.getDynamicOption[' || g.i || ']'), '$.formId') AS INTEGER) END AS b
    FROM nums, range((CASE WHEN json_type(nums.raw_json, '$.getDynamicOption') = 'ARRAY' THEN json_array_length(nums.raw_json, '$.getDynamicOption') ELSE 0 END)::BIGINT) AS g(i)
    UNION ALL
    SELECT nums.n, CASE WHEN json_type(json_extract(nums.raw_json, '$.createDynamicOption[' || c.i || ']'), '$.formId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(json_extract(nums.raw_json, '$.createDynamicOption[' || c.i || ']'), '$.formId') AS INTEGER) END
    FROM nums, range((CASE WHEN json_type(nums.raw_json, '$.createDynamicOption') = 'ARRAY' THEN json_array_length(nums.raw_json, '$.createDynamicOption') ELSE 0 END)::BIGINT) AS c(i)
), e AS (
    SELECT DISTINCT a, b FROM targets WHERE a IS NOT NULL AND b IS NOT NULL
), bound AS (
    SELECT count(*) + 1 AS n FROM (SELECT a AS x FROM e UNION SELECT b FROM e)
), walk AS (
    SELECT a AS src, b AS dst, 1 AS steps FROM e
    UNION
    SELECT w.src, e.b, w.steps + 1 FROM walk w JOIN e ON e.a = w.dst, bound WHERE w.steps < bound.n
)
SELECT src AS form_number, dst AS depends_on, min(steps)::INTEGER AS depth,
       dst IN (SELECT n FROM nums WHERE n IS NOT NULL) AS depends_on_exists
FROM walk GROUP BY src, dst

-- References whose response id is null or held by no valid submission line.
WITH checked_s AS (
    SELECT line_no, batch_no, exported_at, source, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM submission_exports
), enveloped_s AS (
    SELECT line_no, batch_no, exported_at, source, raw_json, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                THEN json_extract_string(raw_json, '$._id."$oid"') END END AS doc_id,
           coalesce(CASE WHEN is_obj THEN CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END,
                    CASE WHEN is_obj THEN CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END) AS version,
           CASE WHEN is_obj THEN coalesce(lower(trim(source)) = 'fieldsurvey-clientformdatas', false)
                AND coalesce(json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                             AND length(json_extract_string(raw_json, '$._id."$oid"')) > 0, false)
                ELSE false END AS valid
    FROM checked_s
), ranked_s AS (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY version DESC NULLS LAST, exported_at DESC, line_no DESC) AS rn
    FROM enveloped_s WHERE valid
), current_docs_s AS (
    SELECT doc_id, version, line_no, exported_at, raw_json FROM ranked_s WHERE rn = 1
), refs AS (
    SELECT d.doc_id AS submission_id, r.i::INTEGER AS reference_pos,
           CASE json_type(json_extract(d.raw_json, '$.references[' || r.i || ']'), '$.responseId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(json_extract(d.raw_json, '$.references[' || r.i || ']'), '$.responseId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(json_extract(d.raw_json, '$.references[' || r.i || ']'), '$.responseId."$oid"')::VARCHAR END AS response_id
    FROM current_docs_s d, range((CASE WHEN json_type(d.raw_json, '$.references') = 'ARRAY' THEN json_array_length(d.raw_json, '$.references') ELSE 0 END)::BIGINT) AS r(i)
)
SELECT submission_id, reference_pos, response_id FROM refs
WHERE response_id IS NULL OR response_id NOT IN (SELECT doc_id FROM enveloped_s WHERE valid)

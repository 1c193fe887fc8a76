-- Questions whose first initial answer is missing from the final answer values.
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
), sq AS (
    SELECT d.doc_id, q.i::INTEGER AS question_pos, json_extract(d.raw_json, '$.question[' || q.i || ']') AS q
    FROM current_docs_s d, range((CASE WHEN json_type(d.raw_json, '$.question') = 'ARRAY' THEN json_array_length(d.raw_json, '$.question') ELSE 0 END)::BIGINT) AS q(i)
), rows_ AS (
    SELECT doc_id AS submission_id, question_pos, CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id,
           CASE json_type(json_extract(q, '$.intialAnswer[0]'), '$.value') WHEN 'VARCHAR' THEN json_extract_string(json_extract(q, '$.intialAnswer[0]'), '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(json_extract(q, '$.intialAnswer[0]'), '$.value')::VARCHAR END AS initial_value,
           coalesce(list_sort(list_filter(
               CASE WHEN json_type(q, '$.answer') = 'ARRAY' THEN list_transform(json_extract(q, '$.answer[*]'), lambda x: CASE json_type(x, '$.value') WHEN 'VARCHAR' THEN json_extract_string(x, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(x, '$.value')::VARCHAR END) END,
               lambda v: v IS NOT NULL)), []::VARCHAR[]) AS final_values
    FROM sq WHERE json_type(q, '$.intialAnswer') = 'ARRAY' AND json_array_length(q, '$.intialAnswer') > 0
)
SELECT * FROM rows_ WHERE initial_value IS NULL OR NOT list_contains(final_values, initial_value)

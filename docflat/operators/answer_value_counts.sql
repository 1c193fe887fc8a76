-- Answers per form question and value, trimmed and lower-cased; null values left out.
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
    SELECT d.doc_id, d.raw_json, q.i AS question_pos, json_extract(d.raw_json, '$.question[' || q.i || ']') AS q
    FROM current_docs_s d, range((CASE WHEN json_type(d.raw_json, '$.question') = 'ARRAY' THEN json_array_length(d.raw_json, '$.question') ELSE 0 END)::BIGINT) AS q(i)
), answers AS (
    SELECT CASE json_type(sq.q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(sq.q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(sq.q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(a.e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(a.e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(a.e, '$.value')::VARCHAR END AS value, sq.doc_id AS submission_id,
           sq.question_pos::INTEGER AS question_pos, a.i::INTEGER AS answer_pos,
           CASE json_type(sq.raw_json, '$.formUiniqueId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(sq.raw_json, '$.formUiniqueId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(sq.raw_json, '$.formUiniqueId."$oid"')::VARCHAR END AS formUniqueId, CASE json_type(sq.raw_json, '$.language') WHEN 'VARCHAR' THEN json_extract_string(sq.raw_json, '$.language') WHEN 'NULL' THEN NULL ELSE json_extract(sq.raw_json, '$.language')::VARCHAR END AS language,
           CASE json_type(sq.raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(sq.raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(sq.raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(sq.raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(sq.raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS createdAt
    FROM sq, LATERAL (SELECT i, json_extract(sq.q, '$.answer[' || i || ']') AS e FROM range((CASE WHEN json_type(sq.q, '$.answer') = 'ARRAY' THEN json_array_length(sq.q, '$.answer') ELSE 0 END)::BIGINT) AS r(i)) a
)
SELECT formUniqueId AS form_unique_id, question_id, lower(trim(value)) AS value, count(*) AS answers
FROM answers WHERE value IS NOT NULL GROUP BY ALL

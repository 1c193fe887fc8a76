-- Final answers of current submissions, straight from the JSON text: one row
-- per question[].answer[] element, inner at both levels, with 0-based positions.
WITH current_docs AS (
    WITH checked AS (
        SELECT line_no, exported_at, source, raw_json,
               CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
        FROM submission_exports
    ), enveloped AS (
        SELECT line_no, exported_at, raw_json,
               CASE WHEN is_obj AND json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                    THEN json_extract_string(raw_json, '$._id."$oid"') END AS doc_id,
               lower(trim(source)) = 'fieldsurvey-clientformdatas' AS right_source,
               coalesce(
                CASE CASE WHEN is_obj THEN json_type(raw_json, '$.modifiedAt."$date"') END
                    WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ
                    WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ
                    WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ)
                    WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ
                END,
                CASE CASE WHEN is_obj THEN json_type(raw_json, '$.createdAt."$date"') END
                    WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ
                    WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ
                    WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ)
                    WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ
                END) AS version
        FROM checked
    ), ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY doc_id ORDER BY version DESC NULLS LAST, exported_at DESC, line_no DESC) AS rn
        FROM enveloped
        WHERE right_source AND doc_id IS NOT NULL AND length(doc_id) > 0
    )
    SELECT doc_id, version, line_no, exported_at, raw_json FROM ranked WHERE rn = 1
), questions AS (
    SELECT d.doc_id, q.i AS question_pos, json_extract(d.raw_json, '$.question[' || q.i || ']') AS q
    FROM current_docs d,
         range((CASE WHEN json_type(d.raw_json, '$.question') = 'ARRAY'
                    THEN json_array_length(d.raw_json, '$.question') ELSE 0 END)::BIGINT) AS q(i)
), answers AS (
    SELECT qs.doc_id, qs.question_pos, qs.q, a.i AS answer_pos, json_extract(qs.q, '$.answer[' || a.i || ']') AS a
    FROM questions qs,
         range((CASE WHEN json_type(qs.q, '$.answer') = 'ARRAY' THEN json_array_length(qs.q, '$.answer') ELSE 0 END)::BIGINT) AS a(i)
)
SELECT json_extract_string(q, '$._id."$oid"') AS question_id,
       json_extract_string(a, '$._id."$oid"') AS answer_id,
       json_extract_string(a, '$.label') AS label,
       json_extract_string(a, '$.textValue') AS textValue,
       json_extract_string(a, '$.value') AS value,
       doc_id AS submission_id,
       question_pos::INTEGER AS question_pos,
       answer_pos::INTEGER AS answer_pos
FROM answers

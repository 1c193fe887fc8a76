-- Questions of every language of every current form, from the JSON text:
-- inner over language[] and question[], order as the integer part of its text.
WITH current_docs AS (
    WITH checked AS (
        SELECT line_no, exported_at, source, raw_json,
               CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
        FROM form_exports
    ), enveloped AS (
        SELECT line_no, exported_at, raw_json,
               CASE WHEN is_obj AND json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                    THEN json_extract_string(raw_json, '$._id."$oid"') END AS doc_id,
               lower(trim(source)) = 'fieldsurvey-forms' AS right_source,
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
), langs AS (
    SELECT d.doc_id, l.i AS language_pos, json_extract(d.raw_json, '$.language[' || l.i || ']') AS lang
    FROM current_docs d,
         range((CASE WHEN json_type(d.raw_json, '$.language') = 'ARRAY'
                    THEN json_array_length(d.raw_json, '$.language') ELSE 0 END)::BIGINT) AS l(i)
), qs AS (
    SELECT lg.doc_id, lg.language_pos, lg.lang, q.i AS question_pos,
           json_extract(lg.lang, '$.question[' || q.i || ']') AS q
    FROM langs lg,
         range((CASE WHEN json_type(lg.lang, '$.question') = 'ARRAY'
                    THEN json_array_length(lg.lang, '$.question') ELSE 0 END)::BIGINT) AS q(i)
)
SELECT json_extract_string(q, '$._id."$oid"') AS question_id,
       json_extract_string(lang, '$._id."$oid"') AS language_id,
       json_extract_string(q, '$.label') AS label,
       json_extract_string(q, '$.title') AS title,
       json_extract_string(q, '$.shortKey') AS shortKey,
       try_cast(nullif(regexp_extract(json_extract_string(q, '$.order'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS "order",
       json_extract_string(q, '$.viewSequence') AS viewSequence,
       json_extract_string(q, '$.input_type') AS input_type,
       CASE WHEN json_type(q, '$.editable') = 'BOOLEAN' THEN json_extract(q, '$.editable')::BOOLEAN END AS editable,
       CASE WHEN json_type(q, '$.isOtherMaster') = 'BOOLEAN' THEN json_extract(q, '$.isOtherMaster')::BOOLEAN END AS isOtherMaster,
       CASE WHEN json_type(q, '$.isEncrypted') = 'BOOLEAN' THEN json_extract(q, '$.isEncrypted')::BOOLEAN END AS isEncrypted,
       CASE WHEN json_type(q, '$.showComment') = 'BOOLEAN' THEN json_extract(q, '$.showComment')::BOOLEAN END AS showComment,
       json_extract_string(q, '$.information') AS information,
       json_extract_string(q, '$.hint') AS hint,
       json_extract_string(q, '$.width') AS width,
       doc_id AS form_id,
       language_pos::INTEGER AS language_pos,
       question_pos::INTEGER AS question_pos,
       json_extract_string(q, '$.order') AS order_raw
FROM qs

-- Answer choices of every question; questions without choices keep one placeholder.
-- option_id: the $oid text of an object id, or the plain string id.
WITH checked AS (
    SELECT line_no, batch_no, exported_at, source, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM form_exports
), enveloped AS (
    SELECT line_no, batch_no, exported_at, source, raw_json, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                THEN json_extract_string(raw_json, '$._id."$oid"') END END AS doc_id,
           coalesce(CASE WHEN is_obj THEN CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END,
                    CASE WHEN is_obj THEN CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END) AS version,
           CASE WHEN is_obj THEN coalesce(lower(trim(source)) = 'fieldsurvey-forms', false)
                AND coalesce(json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                             AND length(json_extract_string(raw_json, '$._id."$oid"')) > 0, false)
                ELSE false END AS valid
    FROM checked
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY version DESC NULLS LAST, exported_at DESC, line_no DESC) AS rn
    FROM enveloped WHERE valid
), current_docs AS (
    SELECT doc_id, version, line_no, exported_at, raw_json FROM ranked WHERE rn = 1
), langs AS (
    SELECT d.doc_id, l.i AS language_pos, json_extract(d.raw_json, '$.language[' || l.i || ']') AS lang
    FROM current_docs d, range((CASE WHEN json_type(d.raw_json, '$.language') = 'ARRAY' THEN json_array_length(d.raw_json, '$.language') ELSE 0 END)::BIGINT) AS l(i)
), qs AS (
    SELECT lg.doc_id, lg.language_pos, lg.lang, q.i AS question_pos,
           json_extract(lg.lang, '$.question[' || q.i || ']') AS q
    FROM langs lg, range((CASE WHEN json_type(lg.lang, '$.question') = 'ARRAY' THEN json_array_length(lg.lang, '$.question') ELSE 0 END)::BIGINT) AS q(i)
), elems AS (
    SELECT qs.*, e.i AS raw_pos,
           CASE WHEN e.i >= 0 THEN json_extract(qs.q, '$.answer_option[' || e.i || ']') END AS e
    FROM qs, range((CASE WHEN json_type(qs.q, '$.answer_option') = 'ARRAY' AND json_array_length(qs.q, '$.answer_option') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.answer_option') = 'ARRAY' THEN json_array_length(qs.q, '$.answer_option') ELSE 0 END)::BIGINT) AS e(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id,
       CASE json_type(e, '$._id') WHEN 'VARCHAR' THEN json_extract_string(e, '$._id')
            WHEN 'OBJECT' THEN CASE json_type(e, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(e, '$._id."$oid"')
                                   WHEN 'NULL' THEN NULL ELSE json_extract(e, '$._id."$oid"')::VARCHAR END END AS option_id,
       CASE json_type(e, '$.name') WHEN 'VARCHAR' THEN json_extract_string(e, '$.name') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.name')::VARCHAR END AS name, CASE json_type(e, '$.shortKey') WHEN 'VARCHAR' THEN json_extract_string(e, '$.shortKey') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.shortKey')::VARCHAR END AS shortKey, CASE json_type(e, '$.viewSequence') WHEN 'VARCHAR' THEN json_extract_string(e, '$.viewSequence') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.viewSequence')::VARCHAR END AS viewSequence,
       CASE json_type(e, '$.visibility') WHEN 'VARCHAR' THEN json_extract_string(e, '$.visibility') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.visibility')::VARCHAR END AS visibility, CASE json_type(e, '$.did') WHEN 'VARCHAR' THEN json_extract_string(e, '$.did') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.did')::VARCHAR END AS did, CASE json_type(e, '$.coordinate') WHEN 'VARCHAR' THEN json_extract_string(e, '$.coordinate') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.coordinate')::VARCHAR END AS coordinate,
       doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, CASE WHEN raw_pos >= 0 THEN raw_pos::INTEGER END AS option_pos
FROM elems

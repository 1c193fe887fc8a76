-- Operands of every restriction, outer at the restriction and the operand level.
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
), restrictions AS (
    SELECT qs.*, r.i AS r_pos, CASE WHEN r.i >= 0 THEN json_extract(qs.q, '$.restrictions[' || r.i || ']') END AS r
    FROM qs, range((CASE WHEN json_type(qs.q, '$.restrictions') = 'ARRAY' AND json_array_length(qs.q, '$.restrictions') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.restrictions') = 'ARRAY' THEN json_array_length(qs.q, '$.restrictions') ELSE 0 END)::BIGINT) AS r(i)
), orders AS (
    SELECT rs.*, o.i AS o_pos, CASE WHEN o.i >= 0 THEN json_extract(rs.r, '$.orders[' || o.i || ']') END AS o
    FROM restrictions rs, range((CASE WHEN json_type(rs.r, '$.orders') = 'ARRAY' AND json_array_length(rs.r, '$.orders') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(rs.r, '$.orders') = 'ARRAY' THEN json_array_length(rs.r, '$.orders') ELSE 0 END)::BIGINT) AS o(i)
)
SELECT CASE json_type(r, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(r, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(r, '$._id."$oid"')::VARCHAR END AS restriction_id, CASE json_type(o, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(o, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(o, '$._id."$oid"')::VARCHAR END AS order_id,
       try_cast(nullif(regexp_extract(CASE json_type(o, '$.order') WHEN 'VARCHAR' THEN json_extract_string(o, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(o, '$.order')::VARCHAR END, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS "order", CASE json_type(o, '$.value') WHEN 'VARCHAR' THEN json_extract_string(o, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(o, '$.value')::VARCHAR END AS value, doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos,
       CASE WHEN r_pos >= 0 THEN r_pos::INTEGER END AS restriction_pos,
       CASE WHEN o_pos >= 0 THEN o_pos::INTEGER END AS order_pos, CASE json_type(o, '$.order') WHEN 'VARCHAR' THEN json_extract_string(o, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(o, '$.order')::VARCHAR END AS order_raw
FROM orders

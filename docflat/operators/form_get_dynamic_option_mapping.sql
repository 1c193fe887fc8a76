-- Field mappings inside every dynamic choice source, inner at both levels.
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
), gs AS (
    SELECT d.doc_id, g.i AS option_pos, json_extract(d.raw_json, '$.getDynamicOption[' || g.i || ']') AS g
    FROM current_docs d, range((CASE WHEN json_type(d.raw_json, '$.getDynamicOption') = 'ARRAY' THEN json_array_length(d.raw_json, '$.getDynamicOption') ELSE 0 END)::BIGINT) AS g(i)
), ms AS (
    SELECT gs.*, m.i AS mapping_pos, json_extract(gs.g, '$.dataOrdersMapping[' || m.i || ']') AS m
    FROM gs, range((CASE WHEN json_type(gs.g, '$.dataOrdersMapping') = 'ARRAY' THEN json_array_length(gs.g, '$.dataOrdersMapping') ELSE 0 END)::BIGINT) AS m(i)
)
SELECT CASE json_type(g, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(g, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(g, '$._id."$oid"')::VARCHAR END AS option_id, CASE json_type(m, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(m, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(m, '$._id."$oid"')::VARCHAR END AS mapping_id, CASE json_type(m, '$.fromOrder') WHEN 'VARCHAR' THEN json_extract_string(m, '$.fromOrder') WHEN 'NULL' THEN NULL ELSE json_extract(m, '$.fromOrder')::VARCHAR END AS fromOrder,
       CASE json_type(m, '$.toOrder') WHEN 'VARCHAR' THEN json_extract_string(m, '$.toOrder') WHEN 'NULL' THEN NULL ELSE json_extract(m, '$.toOrder')::VARCHAR END AS toOrder, doc_id AS form_id, option_pos::INTEGER AS option_pos,
       mapping_pos::INTEGER AS mapping_pos
FROM ms

-- One row per createDynamicOption[] element of every current form.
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
), cs AS (
    SELECT d.doc_id, c.i AS option_pos, json_extract(d.raw_json, '$.createDynamicOption[' || c.i || ']') AS c
    FROM current_docs d, range((CASE WHEN json_type(d.raw_json, '$.createDynamicOption') = 'ARRAY' THEN json_array_length(d.raw_json, '$.createDynamicOption') ELSE 0 END)::BIGINT) AS c(i)
)
SELECT doc_id AS form_id, CASE json_type(c, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(c, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(c, '$._id."$oid"')::VARCHAR END AS dynamic_option_id, CASE json_type(c, '$.childGroup') WHEN 'VARCHAR' THEN json_extract_string(c, '$.childGroup') WHEN 'NULL' THEN NULL ELSE json_extract(c, '$.childGroup')::VARCHAR END AS child_group,
       CASE WHEN json_type(c, '$.optionIdentifier') = 'ARRAY' THEN list_transform(json_extract(c, '$.optionIdentifier[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS option_identifiers, CASE WHEN json_type(c, '$.conditions') = 'ARRAY' THEN list_transform(json_extract(c, '$.conditions[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS conditions,
       CASE json_type(c, '$.parentOrder') WHEN 'VARCHAR' THEN json_extract_string(c, '$.parentOrder') WHEN 'NULL' THEN NULL ELSE json_extract(c, '$.parentOrder')::VARCHAR END AS parent_order, CASE WHEN json_type(c, '$.formId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(c, '$.formId') AS INTEGER) END AS form_ref_id,
       CASE json_type(c, '$.order') WHEN 'VARCHAR' THEN json_extract_string(c, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(c, '$.order')::VARCHAR END AS "order", option_pos::INTEGER AS option_pos
FROM cs

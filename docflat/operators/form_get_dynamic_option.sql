-- One row per getDynamicOption[] element of every current form.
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
)
SELECT doc_id AS form_id, CASE json_type(g, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(g, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(g, '$._id."$oid"')::VARCHAR END AS option_id, CASE WHEN json_type(g, '$.formId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(g, '$.formId') AS INTEGER) END AS formId,
       CASE json_type(g, '$.orderToDisplayIn') WHEN 'VARCHAR' THEN json_extract_string(g, '$.orderToDisplayIn') WHEN 'NULL' THEN NULL ELSE json_extract(g, '$.orderToDisplayIn')::VARCHAR END AS orderToDisplayIn, CASE WHEN json_type(g, '$.isReusuable') = 'BOOLEAN' THEN json_extract(g, '$.isReusuable')::BOOLEAN END AS isReusuable,
       CASE WHEN json_type(g, '$.isPrimary') = 'BOOLEAN' THEN json_extract(g, '$.isPrimary')::BOOLEAN END AS isPrimary, CASE WHEN json_type(g, '$.limit') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(g, '$.limit') AS INTEGER) END AS "limit",
       CASE WHEN json_type(g, '$.matchWithCreator') = 'BOOLEAN' THEN json_extract(g, '$.matchWithCreator')::BOOLEAN END AS matchWithCreator, CASE WHEN json_type(g, '$.filterBy') = 'ARRAY' THEN list_transform(json_extract(g, '$.filterBy[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS filterBy,
       CASE WHEN json_type(g, '$.conditions') = 'ARRAY' THEN list_transform(json_extract(g, '$.conditions[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS conditions, CASE WHEN json_type(g, '$.closedCreator') = 'ARRAY' THEN list_transform(json_extract(g, '$.closedCreator[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS closedCreator,
       CASE WHEN json_type(g, '$.closedItself') = 'ARRAY' THEN list_transform(json_extract(g, '$.closedItself[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS closedItself, CASE WHEN json_type(g, '$.showSummary') = 'ARRAY' THEN list_transform(json_extract(g, '$.showSummary[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS showSummary,
       option_pos::INTEGER AS option_pos
FROM gs

-- Latest valid version of every document of the export table form_exports.
-- A line is valid when its trimmed, lower-cased source is 'fieldsurvey-forms' and its
-- text is a JSON object whose _id.$oid is a non-empty string. Version is
-- coalesce(modifiedAt, createdAt): integers and $numberLong are epoch
-- milliseconds, strings ISO-8601. Ties: later exported_at, then larger line_no.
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

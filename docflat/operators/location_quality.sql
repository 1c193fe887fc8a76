-- Parsed position of every current submission and whether it is usable.
WITH checked AS (
    SELECT line_no, batch_no, exported_at, source, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM submission_exports
), enveloped AS (
    SELECT line_no, batch_no, exported_at, source, raw_json, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                THEN json_extract_string(raw_json, '$._id."$oid"') END END AS doc_id,
           coalesce(CASE WHEN is_obj THEN CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END,
                    CASE WHEN is_obj THEN CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END) AS version,
           CASE WHEN is_obj THEN coalesce(lower(trim(source)) = 'fieldsurvey-clientformdatas', false)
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
), loc AS (
    SELECT doc_id AS submission_id,
           CASE WHEN json_type(raw_json, '$.location') = 'OBJECT' THEN CASE json_type(raw_json, '$.location.lat') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.location.lat') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.location.lat')::VARCHAR END END AS lat_text,
           CASE WHEN json_type(raw_json, '$.location') = 'OBJECT' THEN CASE json_type(raw_json, '$.location.lng') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.location.lng') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.location.lng')::VARCHAR END END AS lng_text,
           CASE WHEN json_type(raw_json, '$.location') = 'OBJECT' THEN CASE json_type(raw_json, '$.location.accuracy') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.location.accuracy') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.location.accuracy')::VARCHAR END END AS acc_text
    FROM current_docs
), parsed AS (
    SELECT submission_id, lat_text, lng_text,
           CASE WHEN regexp_full_match(trim(lat_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(lat_text) AS DOUBLE) END AS lat,
           CASE WHEN regexp_full_match(trim(lng_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(lng_text) AS DOUBLE) END AS lng,
           CASE WHEN regexp_full_match(trim(acc_text), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(acc_text) AS DOUBLE) END AS accuracy
    FROM loc
)
SELECT submission_id, lat, lng, accuracy,
       CASE WHEN lat_text IS NULL AND lng_text IS NULL THEN 'missing'
            WHEN lat IS NULL OR lng IS NULL THEN 'unparseable'
            WHEN lat = 0 AND lng = 0 THEN 'zero'
            WHEN abs(lat) > 90 OR abs(lng) > 180 THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM parsed

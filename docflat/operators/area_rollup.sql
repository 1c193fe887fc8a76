-- Submissions and distinct logins up state, district, block, with subtotals.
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
), meta AS (
    SELECT CASE json_type(raw_json, '$.appVersion') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.appVersion') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.appVersion')::VARCHAR END AS "appVersion",
       CASE WHEN json_type(raw_json, '$.formId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.formId') AS INTEGER) END AS "formId",
       CASE json_type(raw_json, '$.formUiniqueId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.formUiniqueId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.formUiniqueId."$oid"')::VARCHAR END AS "formUniqueId",
       CASE json_type(raw_json, '$.language') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.language') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.language')::VARCHAR END AS "language",
       CASE json_type(raw_json, '$.mobileCreatedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.mobileCreatedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.mobileCreatedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.mobileCreatedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.mobileCreatedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "mobileCreatedAt",
       CASE json_type(raw_json, '$.mobileUpdatedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.mobileUpdatedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.mobileUpdatedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.mobileUpdatedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.mobileUpdatedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "mobileUpdatedAt",
       CASE json_type(raw_json, '$.reportDate."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.reportDate."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.reportDate."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.reportDate."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.reportDate."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "reportDate",
       CASE json_type(raw_json, '$.transactionId') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.transactionId') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.transactionId')::VARCHAR END AS "transactionId",
       CASE json_type(raw_json, '$.version') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.version') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.version')::VARCHAR END AS "version",
       CASE json_type(raw_json, '$.deviceId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.deviceId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.deviceId."$oid"')::VARCHAR END AS "deviceId",
       CASE json_type(raw_json, '$.uniqueId') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.uniqueId') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.uniqueId')::VARCHAR END AS "uniqueId",
       CASE WHEN json_type(raw_json, '$.isActive') = 'BOOLEAN' THEN json_extract(raw_json, '$.isActive')::BOOLEAN END AS "isActive",
       CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "createdAt",
       CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "modifiedAt",
       CASE json_type(raw_json, '$.surveyStartAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.surveyStartAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.surveyStartAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.surveyStartAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.surveyStartAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "surveyStartAt",
       CASE WHEN json_type(raw_json, '$.timeTaken') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.timeTaken') AS INTEGER) END AS "timeTaken",
       CASE json_type(raw_json, '$.backgroundVoice') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.backgroundVoice') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.backgroundVoice')::VARCHAR END AS "backgroundVoice",
       CASE json_type(raw_json, '$.state."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.state."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.state."$oid"')::VARCHAR END AS "state",
       CASE json_type(raw_json, '$.district."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.district."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.district."$oid"')::VARCHAR END AS "district",
       CASE json_type(raw_json, '$.block."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.block."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.block."$oid"')::VARCHAR END AS "block",
       CASE json_type(raw_json, '$.gramPanchayat."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.gramPanchayat."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.gramPanchayat."$oid"')::VARCHAR END AS "gramPanchayat",
       CASE json_type(raw_json, '$.village') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.village') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.village')::VARCHAR END AS "village",
       CASE json_type(raw_json, '$.hamlet') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.hamlet') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.hamlet')::VARCHAR END AS "hamlet",
       CASE json_type(raw_json, '$.loginId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.loginId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.loginId."$oid"')::VARCHAR END AS "loginId",
       CASE json_type(raw_json, '$.organisationId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.organisationId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.organisationId."$oid"')::VARCHAR END AS "organisationId",
       CASE json_type(raw_json, '$.project."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.project."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.project."$oid"')::VARCHAR END AS "project",
       CASE json_type(raw_json, '$.partner."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.partner."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.partner."$oid"')::VARCHAR END AS "partner",
       CASE json_type(raw_json, '$.groupResponseId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.groupResponseId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.groupResponseId."$oid"')::VARCHAR END AS "groupResponseId",
       CASE json_type(raw_json, '$.parentResponseId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.parentResponseId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.parentResponseId."$oid"')::VARCHAR END AS "parentResponseId",
       CASE WHEN json_type(raw_json, '$.__v') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.__v') AS INTEGER) END AS "__v",
       doc_id AS submission_id
    FROM current_docs
)
SELECT (3 - grouping("state") - grouping("district") - grouping("block"))::INTEGER AS level,
       "state", "district", "block", count(*) AS submissions, count(DISTINCT "loginId") AS logins
FROM meta GROUP BY ROLLUP ("state", "district", "block")

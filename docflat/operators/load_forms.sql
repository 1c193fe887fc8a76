-- Receipts of a full form load: rows of each of the 16 form tables.
SELECT 'form_meta' AS destination_table, (SELECT count(*) FROM (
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
)
SELECT doc_id AS form_id,
       CASE WHEN json_type(raw_json, '$.formSchedule') = 'OBJECT' THEN CASE WHEN json_type(raw_json, '$.formSchedule.schedules') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.formSchedule.schedules[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END END AS "form_schedules",
       CASE json_type(raw_json, '$.project."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.project."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.project."$oid"')::VARCHAR END AS "project",
       CASE WHEN json_type(raw_json, '$.isHidden') = 'BOOLEAN' THEN json_extract(raw_json, '$.isHidden')::BOOLEAN END AS "isHidden",
       CASE WHEN json_type(raw_json, '$.projectOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.projectOrder') AS INTEGER) END AS "projectOrder",
       CASE json_type(raw_json, '$.organisationId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.organisationId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.organisationId."$oid"')::VARCHAR END AS "organisation_id",
       CASE WHEN json_type(raw_json, '$.editable') = 'BOOLEAN' THEN json_extract(raw_json, '$.editable')::BOOLEAN END AS "editable",
       CASE json_type(raw_json, '$.saveDataToCollection') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.saveDataToCollection') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.saveDataToCollection')::VARCHAR END AS "saveDataToCollection",
       CASE json_type(raw_json, '$.shortKey') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.shortKey') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.shortKey')::VARCHAR END AS "shortKey",
       CASE json_type(raw_json, '$.masterKey') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.masterKey') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.masterKey')::VARCHAR END AS "masterKey",
       CASE WHEN json_type(raw_json, '$.repairImportedQuestion') = 'BOOLEAN' THEN json_extract(raw_json, '$.repairImportedQuestion')::BOOLEAN END AS "repairImportedQuestion",
       CASE WHEN json_type(raw_json, '$.generateRunTimeUniqueId') = 'BOOLEAN' THEN json_extract(raw_json, '$.generateRunTimeUniqueId')::BOOLEAN END AS "generateRunTimeUniqueId",
       CASE WHEN json_type(raw_json, '$.location') = 'BOOLEAN' THEN json_extract(raw_json, '$.location')::BOOLEAN END AS "location",
       CASE WHEN json_type(raw_json, '$.isPreviewEnabled') = 'BOOLEAN' THEN json_extract(raw_json, '$.isPreviewEnabled')::BOOLEAN END AS "isPreviewEnabled",
       CASE WHEN json_type(raw_json, '$.reportedDateOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.reportedDateOrder') AS INTEGER) END AS "reportedDateOrder",
       CASE WHEN json_type(raw_json, '$.surveyorOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.surveyorOrder') AS INTEGER) END AS "surveyorOrder",
       CASE WHEN json_type(raw_json, '$.stateOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.stateOrder') AS INTEGER) END AS "stateOrder",
       CASE WHEN json_type(raw_json, '$.districtOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.districtOrder') AS INTEGER) END AS "districtOrder",
       CASE WHEN json_type(raw_json, '$.blockOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.blockOrder') AS INTEGER) END AS "blockOrder",
       CASE WHEN json_type(raw_json, '$.gramPanchayatOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.gramPanchayatOrder') AS INTEGER) END AS "gramPanchayatOrder",
       CASE WHEN json_type(raw_json, '$.villageOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.villageOrder') AS INTEGER) END AS "villageOrder",
       CASE WHEN json_type(raw_json, '$.hamletOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.hamletOrder') AS INTEGER) END AS "hamletOrder",
       CASE WHEN json_type(raw_json, '$.dynamicOrder') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.dynamicOrder') AS INTEGER) END AS "dynamicOrder",
       CASE WHEN json_type(raw_json, '$.isVisibleToAll') = 'BOOLEAN' THEN json_extract(raw_json, '$.isVisibleToAll')::BOOLEAN END AS "isVisibleToAll",
       CASE WHEN json_type(raw_json, '$.isLivelihood') = 'BOOLEAN' THEN json_extract(raw_json, '$.isLivelihood')::BOOLEAN END AS "isLivelihood",
       CASE WHEN json_type(raw_json, '$.isMedia') = 'BOOLEAN' THEN json_extract(raw_json, '$.isMedia')::BOOLEAN END AS "isMedia",
       CASE WHEN json_type(raw_json, '$.dynamicData') = 'BOOLEAN' THEN json_extract(raw_json, '$.dynamicData')::BOOLEAN END AS "dynamicData",
       CASE json_type(raw_json, '$.expiryDate."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.expiryDate."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.expiryDate."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.expiryDate."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.expiryDate."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "expiryDate",
       CASE json_type(raw_json, '$.minAppVersion') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.minAppVersion') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.minAppVersion')::VARCHAR END AS "minAppVersion",
       CASE WHEN json_type(raw_json, '$.isActive') = 'BOOLEAN' THEN json_extract(raw_json, '$.isActive')::BOOLEAN END AS "isActive",
       CASE json_type(raw_json, '$.viewSequence') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.viewSequence') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.viewSequence')::VARCHAR END AS "viewSequence",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.restrictedDays') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.restrictedDays[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "restrictedDays",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.duplicateCheckQuestions') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.duplicateCheckQuestions[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "duplicateCheckQuestions",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.keyInfoOrders') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.keyInfoOrders[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "keyInfoOrders",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.nonBypassableOrders') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.nonBypassableOrders[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "nonBypassableOrders",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.modifiedAtOrder') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.modifiedAtOrder[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "modifiedAtOrder",
       CASE WHEN json_type(raw_json, '$.hideAllLabel') = 'BOOLEAN' THEN json_extract(raw_json, '$.hideAllLabel')::BOOLEAN END AS "hideAllLabel",
       CASE WHEN json_type(raw_json, '$.isDynamicCard') = 'BOOLEAN' THEN json_extract(raw_json, '$.isDynamicCard')::BOOLEAN END AS "isDynamicCard",
       CASE WHEN json_type(raw_json, '$.isMaster') = 'BOOLEAN' THEN json_extract(raw_json, '$.isMaster')::BOOLEAN END AS "isMaster",
       CASE WHEN json_type(raw_json, '$.hasCensus') = 'BOOLEAN' THEN json_extract(raw_json, '$.hasCensus')::BOOLEAN END AS "hasCensus",
       CASE WHEN json_type(raw_json, '$.isOnline') = 'BOOLEAN' THEN json_extract(raw_json, '$.isOnline')::BOOLEAN END AS "isOnline",
       CASE WHEN json_type(raw_json, '$.isDraftDisable') = 'BOOLEAN' THEN json_extract(raw_json, '$.isDraftDisable')::BOOLEAN END AS "isDraftDisable",
       CASE WHEN json_type(raw_json, '$.backgroundVoice') = 'BOOLEAN' THEN json_extract(raw_json, '$.backgroundVoice')::BOOLEAN END AS "backgroundVoice",
       CASE WHEN json_type(raw_json, '$.isDashboardDisable') = 'BOOLEAN' THEN json_extract(raw_json, '$.isDashboardDisable')::BOOLEAN END AS "isDashboardDisable",
       CASE WHEN json_type(raw_json, '$.isViewOnly') = 'BOOLEAN' THEN json_extract(raw_json, '$.isViewOnly')::BOOLEAN END AS "isViewOnly",
       CASE WHEN json_type(raw_json, '$.resetButton') = 'BOOLEAN' THEN json_extract(raw_json, '$.resetButton')::BOOLEAN END AS "resetButton",
       CASE json_type(raw_json, '$.cardDesign') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.cardDesign') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.cardDesign')::VARCHAR END AS "cardDesign",
       CASE WHEN json_type(raw_json, '$.isResourceRepository') = 'BOOLEAN' THEN json_extract(raw_json, '$.isResourceRepository')::BOOLEAN END AS "isResourceRepository",
       CASE WHEN json_type(raw_json, '$.isCustomLabel') = 'BOOLEAN' THEN json_extract(raw_json, '$.isCustomLabel')::BOOLEAN END AS "isCustomLabel",
       CASE WHEN json_type(raw_json, '$.isBulkUploadResponse') = 'BOOLEAN' THEN json_extract(raw_json, '$.isBulkUploadResponse')::BOOLEAN END AS "isBulkUploadResponse",
       CASE WHEN json_type(raw_json, '$.isBulkUploadDraft') = 'BOOLEAN' THEN json_extract(raw_json, '$.isBulkUploadDraft')::BOOLEAN END AS "isBulkUploadDraft",
       CASE WHEN json_type(raw_json, '$.onDemandDownload') = 'BOOLEAN' THEN json_extract(raw_json, '$.onDemandDownload')::BOOLEAN END AS "onDemandDownload",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.lockConfig') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.lockConfig[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "lockConfig",
       CASE json_type(raw_json, '$.formType') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.formType') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.formType')::VARCHAR END AS "formType",
       CASE WHEN json_type(raw_json, '$.analysisStatus') = 'BOOLEAN' THEN json_extract(raw_json, '$.analysisStatus')::BOOLEAN END AS "analysisStatus",
       CASE WHEN json_type(raw_json, '$.isReferenceData') = 'BOOLEAN' THEN json_extract(raw_json, '$.isReferenceData')::BOOLEAN END AS "isReferenceData",
       CASE json_type(raw_json, '$.mainFormId') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.mainFormId') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.mainFormId')::VARCHAR END AS "mainFormId",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.actions') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.actions[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "actions",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.tags') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.tags[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "tags",
       CASE WHEN json_type(raw_json, '$.formId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.formId') AS INTEGER) END AS "formId",
       CASE json_type(raw_json, '$.__v') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.__v') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.__v')::VARCHAR END AS "form_version",
       CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "createdAt",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.externalResource') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.externalResource[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "externalResource",
       CASE WHEN json_type(raw_json, '$.fillCount') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw_json, '$.fillCount') AS INTEGER) END AS "fillCount",
       CASE json_type(raw_json, '$.formIcon') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.formIcon') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.formIcon')::VARCHAR END AS "formIcon",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.hooks') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.hooks[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "hooks",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.mandatoryModules') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.mandatoryModules[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "mandatoryModules",
       CASE json_type(raw_json, '$.googleSheet') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.googleSheet') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.googleSheet')::VARCHAR END AS "googleSheet",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.masterConfig') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.masterConfig[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "masterConfig",
       CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS "modifiedAt",
       CASE json_type(raw_json, '$.version') WHEN 'VARCHAR' THEN json_extract_string(raw_json, '$.version') WHEN 'NULL' THEN NULL ELSE json_extract(raw_json, '$.version')::VARCHAR END AS "version",
       CAST(to_json(CASE WHEN json_type(raw_json, '$.maskingConfig') = 'ARRAY' THEN list_transform(json_extract(raw_json, '$.maskingConfig[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END) AS VARCHAR) AS "maskingConfig",
       CASE WHEN json_type(raw_json, '$.copiedFromBackup') = 'BOOLEAN' THEN json_extract(raw_json, '$.copiedFromBackup')::BOOLEAN END AS "copied_from_backup",
       CASE WHEN json_type(raw_json, '$.copiedFromBackup2') = 'BOOLEAN' THEN json_extract(raw_json, '$.copiedFromBackup2')::BOOLEAN END AS "copied_from_backup2"
FROM current_docs
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_language' AS destination_table, (SELECT count(*) FROM (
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
)
SELECT doc_id AS form_id, CASE json_type(lang, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(lang, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(lang, '$._id."$oid"')::VARCHAR END AS language_id, CASE json_type(lang, '$.title') WHEN 'VARCHAR' THEN json_extract_string(lang, '$.title') WHEN 'NULL' THEN NULL ELSE json_extract(lang, '$.title')::VARCHAR END AS language_title,
       CASE WHEN json_type(lang, '$.buttons') = 'ARRAY' THEN list_transform(json_extract(lang, '$.buttons[*]'), lambda x: CASE json_type(x) WHEN 'VARCHAR' THEN json_extract_string(x, '$') WHEN 'NULL' THEN NULL ELSE x::VARCHAR END) END AS buttons, language_pos::INTEGER AS language_pos
FROM langs
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_questions' AS destination_table, (SELECT count(*) FROM (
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
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_parent' AS destination_table, (SELECT count(*) FROM (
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
           CASE WHEN e.i >= 0 THEN json_extract(qs.q, '$.parent[' || e.i || ']') END AS e
    FROM qs, range((CASE WHEN json_type(qs.q, '$.parent') = 'ARRAY' AND json_array_length(qs.q, '$.parent') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.parent') = 'ARRAY' THEN json_array_length(qs.q, '$.parent') ELSE 0 END)::BIGINT) AS e(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.value')::VARCHAR END AS value,
       CASE json_type(e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.type')::VARCHAR END AS type, try_cast(nullif(regexp_extract(CASE json_type(e, '$.order') WHEN 'VARCHAR' THEN json_extract_string(e, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.order')::VARCHAR END, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS "order", doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, CASE WHEN raw_pos >= 0 THEN raw_pos::INTEGER END AS parent_pos,
       CASE json_type(e, '$.order') WHEN 'VARCHAR' THEN json_extract_string(e, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.order')::VARCHAR END AS order_raw
FROM elems
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_child' AS destination_table, (SELECT count(*) FROM (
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
           CASE WHEN e.i >= 0 THEN json_extract(qs.q, '$.child[' || e.i || ']') END AS e
    FROM qs, range((CASE WHEN json_type(qs.q, '$.child') = 'ARRAY' AND json_array_length(qs.q, '$.child') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.child') = 'ARRAY' THEN json_array_length(qs.q, '$.child') ELSE 0 END)::BIGINT) AS e(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.type')::VARCHAR END AS type,
       CASE json_type(e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.value')::VARCHAR END AS value, try_cast(nullif(regexp_extract(CASE json_type(e, '$.order') WHEN 'VARCHAR' THEN json_extract_string(e, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.order')::VARCHAR END, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS "order", doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, CASE WHEN raw_pos >= 0 THEN raw_pos::INTEGER END AS child_pos,
       CASE json_type(e, '$.order') WHEN 'VARCHAR' THEN json_extract_string(e, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.order')::VARCHAR END AS order_raw
FROM elems
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_validation' AS destination_table, (SELECT count(*) FROM (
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
           CASE WHEN e.i >= 0 THEN json_extract(qs.q, '$.validation[' || e.i || ']') END AS e
    FROM qs, range((CASE WHEN json_type(qs.q, '$.validation') = 'ARRAY' AND json_array_length(qs.q, '$.validation') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.validation') = 'ARRAY' THEN json_array_length(qs.q, '$.validation') ELSE 0 END)::BIGINT) AS e(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(e, '$._id') WHEN 'VARCHAR' THEN json_extract_string(e, '$._id') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$._id')::VARCHAR END AS validation_id,
       CASE json_type(e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.value')::VARCHAR END AS value, CASE json_type(e, '$.error_msg') WHEN 'VARCHAR' THEN json_extract_string(e, '$.error_msg') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.error_msg')::VARCHAR END AS error_msg, doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, CASE WHEN raw_pos >= 0 THEN raw_pos::INTEGER END AS validation_pos
FROM elems
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_answer_option' AS destination_table, (SELECT count(*) FROM (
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
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_range_rule' AS destination_table, (SELECT count(*) FROM (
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
), typed AS (
    SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE WHEN json_type(q, '$.min') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(q, '$.min') AS INTEGER) END AS min, CASE WHEN json_type(q, '$.max') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(q, '$.max') AS INTEGER) END AS max,
           CASE json_type(q, '$.pattern') WHEN 'VARCHAR' THEN json_extract_string(q, '$.pattern') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$.pattern')::VARCHAR END AS pattern, doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos
    FROM qs
)
SELECT * FROM typed WHERE min IS NOT NULL OR max IS NOT NULL OR pattern IS NOT NULL
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_restriction' AS destination_table, (SELECT count(*) FROM (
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
           CASE WHEN e.i >= 0 THEN json_extract(qs.q, '$.restrictions[' || e.i || ']') END AS e
    FROM qs, range((CASE WHEN json_type(qs.q, '$.restrictions') = 'ARRAY' AND json_array_length(qs.q, '$.restrictions') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.restrictions') = 'ARRAY' THEN json_array_length(qs.q, '$.restrictions') ELSE 0 END)::BIGINT) AS e(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(e, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(e, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$._id."$oid"')::VARCHAR END AS restriction_id,
       CASE json_type(e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.type')::VARCHAR END AS type, doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, CASE WHEN raw_pos >= 0 THEN raw_pos::INTEGER END AS restriction_pos
FROM elems
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_restriction_order' AS destination_table, (SELECT count(*) FROM (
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
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_resource_url' AS destination_table, (SELECT count(*) FROM (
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
           CASE WHEN e.i >= 0 THEN json_extract(qs.q, '$.resource_urls[' || e.i || ']') END AS e
    FROM qs, range((CASE WHEN json_type(qs.q, '$.resource_urls') = 'ARRAY' AND json_array_length(qs.q, '$.resource_urls') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.resource_urls') = 'ARRAY' THEN json_array_length(qs.q, '$.resource_urls') ELSE 0 END)::BIGINT) AS e(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id,
       CASE json_type(e) WHEN 'VARCHAR' THEN json_extract_string(e, '$') WHEN 'NULL' THEN NULL ELSE e::VARCHAR END AS resource_urls,
       doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, CASE WHEN raw_pos >= 0 THEN raw_pos::INTEGER END AS url_pos
FROM elems
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_weightage' AS destination_table, (SELECT count(*) FROM (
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
           CASE WHEN e.i >= 0 THEN json_extract(qs.q, '$.weightage[' || e.i || ']') END AS e
    FROM qs, range((CASE WHEN json_type(qs.q, '$.weightage') = 'ARRAY' AND json_array_length(qs.q, '$.weightage') > 0 THEN 0 ELSE -1 END)::BIGINT, (CASE WHEN json_type(qs.q, '$.weightage') = 'ARRAY' THEN json_array_length(qs.q, '$.weightage') ELSE 0 END)::BIGINT) AS e(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE WHEN e IS NULL OR json_type(e) = 'NULL' THEN NULL ELSE '{' || concat_ws(',', CASE WHEN (CASE json_type(e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.type')::VARCHAR END) IS NOT NULL THEN '"type":' || CAST(to_json(CASE json_type(e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.type')::VARCHAR END) AS VARCHAR) END, CASE WHEN (CASE json_type(e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.value')::VARCHAR END) IS NOT NULL THEN '"value":' || CAST(to_json(CASE json_type(e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.value')::VARCHAR END) AS VARCHAR) END) || '}' END AS weightage_json,
       doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, CASE WHEN raw_pos >= 0 THEN raw_pos::INTEGER END AS weightage_pos
FROM elems
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_get_dynamic_option' AS destination_table, (SELECT count(*) FROM (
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
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_get_dynamic_option_mapping' AS destination_table, (SELECT count(*) FROM (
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
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_create_dynamic_option' AS destination_table, (SELECT count(*) FROM (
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
) t) AS rows_written, 'ok' AS status
UNION ALL
SELECT 'form_projects' AS destination_table, (SELECT count(*) FROM (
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
), ps AS (
    SELECT d.doc_id, p.i AS project_pos, json_extract(d.raw_json, '$.projects[' || p.i || ']') AS p
    FROM current_docs d, range((CASE WHEN json_type(d.raw_json, '$.projects') = 'ARRAY' THEN json_array_length(d.raw_json, '$.projects') ELSE 0 END)::BIGINT) AS p(i)
)
SELECT doc_id AS form_id, CASE json_type(p, '$."$oid"') WHEN 'VARCHAR' THEN json_extract_string(p, '$."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(p, '$."$oid"')::VARCHAR END AS project_id, project_pos::INTEGER AS project_pos FROM ps
) t) AS rows_written, 'ok' AS status

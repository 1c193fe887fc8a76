-- One header row per current form: ids unwrapped, dates as instants,
-- string arrays as compact JSON text, mistyped values null.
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

-- Lines that cannot be loaded, or load with values whose JSON type differs from
-- the schema's non-string type anywhere in the document, with the first matching reason.
WITH classified AS (
SELECT 'forms' AS collection, line_no,
       CASE WHEN is_obj AND json_type(raw_json, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(raw_json, '$._id."$oid"') END AS doc_id,
       raw_json,
       CASE WHEN coalesce(lower(trim(source)) <> 'fieldsurvey-forms', true) THEN 'wrong_source'
            WHEN NOT is_obj THEN 'malformed_json'
            WHEN coalesce(json_type(raw_json, '$._id."$oid"') <> 'VARCHAR', true)
                 OR length(json_extract_string(raw_json, '$._id."$oid"')) = 0 THEN 'missing_id'
            WHEN (coalesce(json_type(raw_json) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(raw_json) = 'OBJECT', false) AND (coalesce(json_type(json_extract(raw_json, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(json_extract(raw_json, '$.formSchedule')) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(json_extract(raw_json, '$.formSchedule')) = 'OBJECT', false) AND (coalesce(json_type(json_extract(json_extract(raw_json, '$.formSchedule'), '$.schedules')) NOT IN ('NULL', 'ARRAY'), false)))) OR coalesce(json_type(json_extract(raw_json, '$.project')) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(json_extract(raw_json, '$.projects')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(raw_json, '$.projects')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(raw_json, '$.projects'), '$[*]'), lambda e1: coalesce(json_type(e1) NOT IN ('NULL', 'OBJECT'), false))), false))) OR coalesce(json_type(json_extract(raw_json, '$.isHidden')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.projectOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.organisationId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.editable')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.repairImportedQuestion')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.generateRunTimeUniqueId')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.location')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isPreviewEnabled')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.reportedDateOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.surveyorOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.stateOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.districtOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.blockOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.gramPanchayatOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.villageOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.hamletOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.dynamicOrder')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.isVisibleToAll')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isLivelihood')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isMedia')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.dynamicData')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.expiryDate')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.isActive')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.restrictedDays')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.duplicateCheckQuestions')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.keyInfoOrders')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.nonBypassableOrders')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.modifiedAtOrder')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.hideAllLabel')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isDynamicCard')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isMaster')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.hasCensus')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isOnline')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isDraftDisable')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.backgroundVoice')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isDashboardDisable')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isViewOnly')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.resetButton')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isResourceRepository')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isCustomLabel')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isBulkUploadResponse')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isBulkUploadDraft')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.onDemandDownload')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.lockConfig')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.analysisStatus')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.isReferenceData')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.actions')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.tags')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.formId')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR (coalesce(json_type(json_extract(raw_json, '$.createDynamicOption')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(raw_json, '$.createDynamicOption')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(raw_json, '$.createDynamicOption'), '$[*]'), lambda e1: (coalesce(json_type(e1) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e1) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e1, '$.optionIdentifier')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(e1, '$.conditions')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(e1, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(e1, '$.formId')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)))))), false))) OR coalesce(json_type(json_extract(raw_json, '$.createdAt')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.externalResource')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.fillCount')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR (coalesce(json_type(json_extract(raw_json, '$.getDynamicOption')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(raw_json, '$.getDynamicOption')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(raw_json, '$.getDynamicOption'), '$[*]'), lambda e1: (coalesce(json_type(e1) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e1) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e1, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(e1, '$.formId')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(e1, '$.isReusuable')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(e1, '$.isPrimary')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(e1, '$.limit')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(e1, '$.matchWithCreator')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(e1, '$.filterBy')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(e1, '$.conditions')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(e1, '$.closedCreator')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(e1, '$.closedItself')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(e1, '$.showSummary')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e1, '$.dataOrdersMapping')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e1, '$.dataOrdersMapping')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e1, '$.dataOrdersMapping'), '$[*]'), lambda e3: (coalesce(json_type(e3) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e3) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e3, '$._id')) NOT IN ('NULL', 'OBJECT'), false)))))), false)))))))), false))) OR coalesce(json_type(json_extract(raw_json, '$.hooks')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.mandatoryModules')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.masterConfig')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(raw_json, '$.copiedFromBackup')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.copiedFromBackup2')) NOT IN ('NULL', 'BOOLEAN'), false) OR (coalesce(json_type(json_extract(raw_json, '$.language')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(raw_json, '$.language')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(raw_json, '$.language'), '$[*]'), lambda e1: (coalesce(json_type(e1) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e1) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e1, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(e1, '$.buttons')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e1, '$.question')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e1, '$.question')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e1, '$.question'), '$[*]'), lambda e3: (coalesce(json_type(e3) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e3) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e3, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(e3, '$.editable')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(e3, '$.isOtherMaster')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(e3, '$.isEncrypted')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(e3, '$.showComment')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(e3, '$.min')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(e3, '$.max')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR (coalesce(json_type(json_extract(e3, '$.parent')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e3, '$.parent')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e3, '$.parent'), '$[*]'), lambda e5: coalesce(json_type(e5) NOT IN ('NULL', 'OBJECT'), false))), false))) OR (coalesce(json_type(json_extract(e3, '$.child')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e3, '$.child')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e3, '$.child'), '$[*]'), lambda e5: coalesce(json_type(e5) NOT IN ('NULL', 'OBJECT'), false))), false))) OR (coalesce(json_type(json_extract(e3, '$.validation')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e3, '$.validation')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e3, '$.validation'), '$[*]'), lambda e5: coalesce(json_type(e5) NOT IN ('NULL', 'OBJECT'), false))), false))) OR (coalesce(json_type(json_extract(e3, '$.answer_option')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e3, '$.answer_option')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e3, '$.answer_option'), '$[*]'), lambda e5: coalesce(json_type(e5) NOT IN ('NULL', 'OBJECT'), false))), false))) OR coalesce(json_type(json_extract(e3, '$.resource_urls')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e3, '$.restrictions')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e3, '$.restrictions')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e3, '$.restrictions'), '$[*]'), lambda e5: (coalesce(json_type(e5) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e5) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e5, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(json_extract(e5, '$.orders')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e5, '$.orders')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e5, '$.orders'), '$[*]'), lambda e7: (coalesce(json_type(e7) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e7) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e7, '$._id')) NOT IN ('NULL', 'OBJECT'), false)))))), false)))))))), false))) OR (coalesce(json_type(json_extract(e3, '$.weightage')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e3, '$.weightage')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e3, '$.weightage'), '$[*]'), lambda e5: coalesce(json_type(e5) NOT IN ('NULL', 'OBJECT'), false))), false)))))))), false)))))))), false))) OR coalesce(json_type(json_extract(raw_json, '$.modifiedAt')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.maskingConfig')) NOT IN ('NULL', 'ARRAY'), false)))) THEN 'type_mismatch' END AS reason
FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj FROM form_exports)
UNION ALL
SELECT 'clientformdatas' AS collection, line_no,
       CASE WHEN is_obj AND json_type(raw_json, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(raw_json, '$._id."$oid"') END AS doc_id,
       raw_json,
       CASE WHEN coalesce(lower(trim(source)) <> 'fieldsurvey-clientformdatas', true) THEN 'wrong_source'
            WHEN NOT is_obj THEN 'malformed_json'
            WHEN coalesce(json_type(raw_json, '$._id."$oid"') <> 'VARCHAR', true)
                 OR length(json_extract_string(raw_json, '$._id."$oid"')) = 0 THEN 'missing_id'
            WHEN (coalesce(json_type(raw_json) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(raw_json) = 'OBJECT', false) AND (coalesce(json_type(json_extract(raw_json, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.formId')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR coalesce(json_type(json_extract(raw_json, '$.formUiniqueId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.mobileCreatedAt')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.mobileUpdatedAt')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.reportDate')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.deviceId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.isActive')) NOT IN ('NULL', 'BOOLEAN'), false) OR coalesce(json_type(json_extract(raw_json, '$.createdAt')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.modifiedAt')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.surveyStartAt')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.timeTaken')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false) OR (coalesce(json_type(json_extract(raw_json, '$.question')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(raw_json, '$.question')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(raw_json, '$.question'), '$[*]'), lambda e1: (coalesce(json_type(e1) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e1) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e1, '$._id')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(e1, '$.nestedAnswer')) NOT IN ('NULL', 'ARRAY'), false) OR coalesce(json_type(json_extract(e1, '$.history')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e1, '$.intialAnswer')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e1, '$.intialAnswer')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e1, '$.intialAnswer'), '$[*]'), lambda e3: (coalesce(json_type(e3) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e3) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e3, '$._id')) NOT IN ('NULL', 'OBJECT'), false)))))), false))) OR (coalesce(json_type(json_extract(e1, '$.answer')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(e1, '$.answer')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(e1, '$.answer'), '$[*]'), lambda e3: (coalesce(json_type(e3) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e3) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e3, '$._id')) NOT IN ('NULL', 'OBJECT'), false)))))), false)))))))), false))) OR (coalesce(json_type(json_extract(raw_json, '$.references')) NOT IN ('NULL', 'ARRAY'), false) OR (coalesce(json_type(json_extract(raw_json, '$.references')) = 'ARRAY', false) AND coalesce(list_bool_or(list_transform(json_extract(json_extract(raw_json, '$.references'), '$[*]'), lambda e1: (coalesce(json_type(e1) NOT IN ('NULL', 'OBJECT'), false) OR (coalesce(json_type(e1) = 'OBJECT', false) AND (coalesce(json_type(json_extract(e1, '$.responseId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(e1, '$.formId')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)))))), false))) OR coalesce(json_type(json_extract(raw_json, '$.location')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.state')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.district')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.block')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.gramPanchayat')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.loginId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.organisationId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.project')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.partner')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.groupResponseId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.parentResponseId')) NOT IN ('NULL', 'OBJECT'), false) OR coalesce(json_type(json_extract(raw_json, '$.__v')) NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)))) THEN 'type_mismatch' END AS reason
FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj FROM submission_exports)
)
SELECT collection, line_no, doc_id, reason, reason IN ('wrong_source', 'malformed_json', 'missing_id') AS rejected, raw_json
FROM classified WHERE reason IS NOT NULL

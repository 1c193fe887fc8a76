-- First-language questions added, removed or relabelled between consecutive versions of each form.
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
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, version ORDER BY exported_at DESC, line_no DESC) AS k
        FROM enveloped WHERE valid AND version IS NOT NULL) WHERE k = 1
), versions AS (
    SELECT doc_id, version, lag(version) OVER (PARTITION BY doc_id ORDER BY version) AS previous_version, raw_json FROM picked
), qs AS (
    SELECT v.doc_id, v.version, q.i AS pos,
           json_extract(v.raw_json, '$.language[0].question[' || q.i || ']') AS q
    FROM versions v, range((CASE WHEN json_type(v.raw_json, '$.language[0].question') = 'ARRAY' THEN json_array_length(v.raw_json, '$.language[0].question') ELSE 0 END)::BIGINT) AS q(i)
), labels AS (
    SELECT doc_id, version, question_id, arg_min(label, pos) AS label, true AS present FROM (
        SELECT doc_id, version, pos, CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(q, '$.label') WHEN 'VARCHAR' THEN json_extract_string(q, '$.label') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$.label')::VARCHAR END AS label FROM qs)
    WHERE question_id IS NOT NULL GROUP BY ALL
), pairs AS (SELECT doc_id, version, previous_version FROM versions WHERE previous_version IS NOT NULL),
new_side AS (SELECT p.*, l.question_id, l.label AS new_label FROM pairs p JOIN labels l ON l.doc_id = p.doc_id AND l.version = p.version),
old_side AS (SELECT p.*, l.question_id, l.label AS old_label FROM pairs p JOIN labels l ON l.doc_id = p.doc_id AND l.version = p.previous_version),
both_sides AS (
    SELECT coalesce(n.doc_id, o.doc_id) AS form_id, coalesce(n.version, o.version) AS valid_from,
           coalesce(n.previous_version, o.previous_version) AS previous_version,
           coalesce(n.question_id, o.question_id) AS question_id, o.old_label, n.new_label,
           o.doc_id IS NOT NULL AS in_old, n.doc_id IS NOT NULL AS in_new
    FROM new_side n FULL OUTER JOIN old_side o
      ON o.doc_id = n.doc_id AND o.version = n.version AND o.question_id = n.question_id
)
SELECT form_id, valid_from, previous_version,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
            WHEN old_label IS DISTINCT FROM new_label THEN 'relabelled' END AS change,
       question_id, old_label, new_label
FROM both_sides
WHERE NOT in_old OR NOT in_new OR old_label IS DISTINCT FROM new_label

-- All submission export lines, unchanged.
SELECT line_no, batch_no, exported_at, source, raw_json FROM submission_exports

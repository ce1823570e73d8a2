-- Each non-blank landed line with its first failed rule.
SELECT file_name, line_no, batch_id, event_id, error FROM checked

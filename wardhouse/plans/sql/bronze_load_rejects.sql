SELECT file_name, line_no, target_table, reason, line_text FROM delivered_lines WHERE reason IS NOT NULL

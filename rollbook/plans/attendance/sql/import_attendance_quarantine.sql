SELECT file_id, first_row_idx, record_count, verdict FROM upload_events JOIN check_names USING (check_no)

SELECT file_id, text, customer_id, channel FROM csv_records

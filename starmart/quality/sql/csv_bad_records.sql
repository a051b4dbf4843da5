-- uses: delivered_records
SELECT arrived_at, feed, file_no, line_no, reason, record_text FROM delivered_records WHERE reason IS NOT NULL

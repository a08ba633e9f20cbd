-- uses: rate_file_choice, rate_sheet_melt
SELECT folder_id, series, melted.* FROM rate_file_choice JOIN rate_sheet_melt melted USING (file_id)

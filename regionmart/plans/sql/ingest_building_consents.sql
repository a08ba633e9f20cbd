-- uses: latest_release, consent_sheet_clean
SELECT folder_id, cleaned.* FROM latest_release JOIN consent_sheet_clean cleaned USING (file_id)

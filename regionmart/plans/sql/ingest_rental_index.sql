-- uses: latest_release, rental_sheet_melt
SELECT folder_id, melted.* FROM latest_release JOIN rental_sheet_melt melted USING (file_id)

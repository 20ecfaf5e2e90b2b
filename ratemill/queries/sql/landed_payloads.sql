-- uses: landed_files
SELECT file_path AS source_file, doc AS payload FROM landed_files

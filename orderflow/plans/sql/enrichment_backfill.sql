SELECT * FROM $archive_pairs

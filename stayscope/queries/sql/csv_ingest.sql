SELECT * FROM csv_imported

SELECT * FROM ${extracted_history}

SELECT * FROM ${extracted_text}

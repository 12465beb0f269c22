SELECT * EXCLUDE (site) FROM ${extracted_text}

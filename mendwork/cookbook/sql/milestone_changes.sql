SELECT * FROM ${milestone_rows}

SELECT * FROM positioned

"""Generic DataFrame -> DataFrame operators: records, rows, columns, joins, profiles."""

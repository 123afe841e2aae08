"""Plans: the project's data products as compositions of DataFrame operators."""

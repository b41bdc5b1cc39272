"""DataFrame-to-DataFrame operators: words, sales, joins, transit, ranking,
graph algorithms, sketches and learning."""

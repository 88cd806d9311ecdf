"""Generic DataFrame operators: cleaning, quantiles, ordered sequences, isolation forests and relational helpers."""

"""Relational building blocks over DataFrames: fact clean-up, dimension joins,
measure compilation, date sets for time calculations, audits and profiles."""

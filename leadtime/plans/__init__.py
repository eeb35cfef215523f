"""Plans built from the operators: reports, history upkeep, exploration and publishing."""

"""Table operators the analyses are composed of."""

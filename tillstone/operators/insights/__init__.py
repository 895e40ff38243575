"""LLM-generated commentary: prompt construction, model calls and the insight log."""

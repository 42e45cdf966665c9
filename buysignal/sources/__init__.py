"""Data sources and sinks: input tables, topics, output tables, the model store and temporary storage."""

"""Match-day articles: fact extraction, prompt building, generation and formatting for display."""

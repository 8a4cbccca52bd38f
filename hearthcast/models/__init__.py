"""The linear, random-forest and boosted price models, and their evaluation."""

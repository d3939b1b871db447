"""Jobs that prepare and evaluate language-model, translation and question-answering data."""

"""Classification, embedding and clustering models trained on the pages."""

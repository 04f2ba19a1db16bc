"""Text corpus preparation for language-model training. The rest of the library never imports it."""

"""Jobs downstream of staging: facts, marts, publishing, and the end-to-end daily pipeline."""

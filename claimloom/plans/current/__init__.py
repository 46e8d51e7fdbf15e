"""Claims from the current system, where a case contains a core benefit and its related benefits."""

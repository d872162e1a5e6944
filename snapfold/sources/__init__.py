"""Reading landed responses and the versioned warehouse tables."""

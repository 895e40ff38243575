"""Report documents and their files: listings, chart sections, embedded images and web pages."""

"""Link legacy claims to their migrated benefits and audit the manually maintained key map."""

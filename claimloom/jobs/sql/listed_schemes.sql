SELECT scheme_number FROM lookup_sheets WHERE sheet = 'scheme_list' AND list_name = 'trustee_review'

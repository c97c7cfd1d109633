SELECT k AS net_to_gross, margin AS bank_margin, dp AS min_down_payment FROM credit

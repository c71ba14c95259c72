"""Wording of common license notices, by SPDX identifier and form, and the words that tell them apart."""

TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "MIT (reference)": "Released under the MIT License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache-2.0 (reference)": "Licensed under the Apache License, Version 2.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "BSD (reference)": "Released under the BSD License.",
    "ISC (reference)": "Released under the ISC License.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "This work is licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
}
#: Phrases without which a notice is not of that license, however much of the rest is there.
DISTINGUISHING = {
    "MIT (reference)": ("MIT",), "ISC": ("with or without fee", "provided that"), "0BSD": ("with or without fee",),
    "BSD (reference)": ("BSD",), "ISC (reference)": ("ISC",), "Apache-2.0": ("Apache License", "version 2.0"),
    "Apache-2.0 (reference)": ("Apache License", "version 2.0"), "MPL-2.0": ("Mozilla Public License", "2.0"),
    "BSL-1.0": ("Boost Software License", "1.0"), "EPL-1.0": ("Eclipse Public License v1.0",), "EPL-2.0": ("Eclipse Public License", "2.0"),
    "Unlicense": ("unencumbered", "public domain"), "CC0-1.0": ("CC0 1.0",),
}

for short, name, version in (
        ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3")):
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
              f"{name} as published by the Free Software Foundation, either version {version} of the License")
    TEMPLATES |= {f"{short}-or-later": f"{notice}, or (at your option) any later version.", f"{short}-only": f"{notice}.",
                  f"{short} (reference)": f"This work is licensed under the {name}, version {version}."}
    DISTINGUISHING |= {f"{short}-or-later": (name, f"version {version} of", "later version"), f"{short}-only": (name, f"version {version} of"),
                       f"{short} (reference)": (name, f"version {version}")}

for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
    ending = "NoDerivatives" if version == "4.0" else "NoDerivs"
    for short, name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", f"-{ending}"),
                        ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", f"-NonCommercial-{ending}")):
        TEMPLATES |= {f"CC-{short}-{version}": f"This work is licensed under a Creative Commons Attribution{name} {version} {scope} License.",
                      f"CC-{short}-{version} (reference)": f"Licensed under CC {short} {version}."}
        DISTINGUISHING |= {f"CC-{short}-{version}": (f"Creative Commons Attribution{name} {version}",),
                           f"CC-{short}-{version} (reference)": (f"CC {short} {version}",)}
